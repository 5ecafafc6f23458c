"""Queries that run each corpus operator with production parameters and return a compact report.

The data directory holds `documents`, `labels`, `pages` and `embeddings` as `<table>.parquet`.
Reports replace long texts and id lists with digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, log1p

from brandledger.llm.clustering import cluster_embeddings
from brandledger.llm.embedding_dedup import group_similar_embeddings
from brandledger.llm.language_model import score_language
from brandledger.llm.line_dedup import drop_repeated_lines
from brandledger.llm.line_quality import score_line_quality, train_line_model
from brandledger.llm.main_text import extract_main_text
from brandledger.llm.mixing import plan_mix
from brandledger.llm.packing import pack_documents
from brandledger.llm.periodic_runs import collapse_periodic_runs
from brandledger.llm.pii import find_personal_data
from brandledger.llm.pii_patterns import BASE_KINDS
from brandledger.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    train_quality_model,
)
from brandledger.llm.sentence_pieces import encode_pieces
from brandledger.llm.simhash import group_by_simhash
from brandledger.llm.vocabularies import resolve_tokenizer_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
MIN_LINE_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually annotated quality labels as `doc_id` and `label`."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the base rule matches."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    annotated = find_personal_data(_read_texts(spark, data_dir))
    return annotated.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, with boilerplate removed."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings with a cosine similarity of at least 0.95."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, with 1/7 of the corpus held out from training."""
    scores = score_language(_read_texts(spark, data_dir), ~_is_in_fold(2, of=7))
    return scores.selectExpr(
        "doc_id",
        "NOT learnt AS held_out",
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance of at most 2)."""
    groups = group_by_simhash(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return encode_pieces(
        _read_texts(spark, data_dir), model_file, with_decoded=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by 3+ documents; return line counts and a digest of the remaining text."""
    cleaned = drop_repeated_lines(_read_texts(spark, data_dir), min_documents=3)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the rules and the classifier."""
    docs = _read_texts(spark, data_dir)
    scored = evaluate_quality(
        docs, train_quality_model(docs, read_quality_labels(spark, data_dir))
    )
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, end_id=PACKING_END_ID
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces, placing the large `ids` column last."""
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select("doc_id", "start", "length", checksum, *position_cols, "ids")


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a line-level quality model, holding out a fifth of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    model = train_line_model(
        docs, read_quality_labels(spark, data_dir).where(~held_out)
    )
    predicted = (col("score") >= MIN_LINE_QUALITY).cast("int")
    return score_line_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run and result digests.

    Ties for the most repeated run are broken by earliest start, then by shortest period.
    """
    has_more_repeats = "run.length * best.period > best.length * run.period"
    formatted_runs = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    top_run = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))"
    collapsed = collapse_periodic_runs(
        docs.select("doc_id", "text"), min_repeats=4, min_words=6
    )
    return collapsed.selectExpr("*", f"{top_run} AS top").selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length DIV top.period AS exponent_milli",
        f"sha2(array_join({formatted_runs}, ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and inertia metrics, using 16 clusters and 3 iterations."""
    vectors = read_table(spark, data_dir, "embeddings")
    clustering = cluster_embeddings(
        vectors, length=64, clusters=16, rounds=3, scale=64, seed=1
    )
    return clustering.members.join(
        broadcast(clustering.clusters), "cluster"
    ).selectExpr(
        *("vec_id", "cluster", "distance", "cluster_inertia", "inertia"),
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
        "n_checked",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a data mix 1.5 times the corpus size.

    Beyond full copies of a source, longer documents are slightly favoured for their longer context.
    """
    docs = read_table(spark, data_dir, "documents")
    importance = log1p("size")
    plan = plan_mix(
        docs, SOURCE_WEIGHTS, budget=1.5, max_copies=2, importance=importance
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(remainder: int, *, of: int) -> Column:
    """Test whether the id string's CRC32 modulo `of` is `remainder`. Null ids are in no fold."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {remainder}")
