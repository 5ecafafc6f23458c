"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns and update `n_chars` when the text changes. Every stage
treats null text as empty, never truncates long text, handles a null id like any other, and returns
no rows for empty input. Duplicate rows are removed in the third stage. Each stage documents how it
breaks ties.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from brandledger.llm import queries
from brandledger.llm.batches import configure_arrow_batch_size
from brandledger.llm.line_dedup import drop_repeated_lines
from brandledger.llm.packing import pack_documents
from brandledger.llm.pii import find_personal_data
from brandledger.llm.quality_rules import (
    MIN_WORDS,
    evaluate_quality,
    train_quality_model,
)
from brandledger.llm.simhash import drop_near_duplicates
from brandledger.llm.vocabularies import resolve_tokenizer_path
from brandledger.sources.workspace import materialize_to_files


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that the quality rules or the classifier reject.

    Empty documents are dropped. Documents exactly at a threshold are kept.
    """
    configure_arrow_batch_size(spark)
    model = train_quality_model(docs, queries.read_quality_labels(spark, data_dir))
    return _unnest_document(
        evaluate_quality(_nest_document(docs), model).where("kept"), text=col("text")
    )


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in three or more documents.

    Each such line is kept only in the document with the largest id. Documents that become too
    short for the quality rules as a result are dropped.
    """
    configure_arrow_batch_size(spark)
    deduped_df = drop_repeated_lines(_nest_document(docs), min_documents=3)
    is_long_enough = col("kept_text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    return _unnest_with_text(
        deduped_df.where((col("n_dropped") == 0) | is_long_enough), "kept_text"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group.

    Documents with no words form a single group. Ties on id are broken by content hash.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and secrets with their type name, using the first match when two overlap."""
    configure_arrow_batch_size(spark)
    return _unnest_with_text(find_personal_data(_nest_document(docs)), "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments that pack into 2,048-token sequences.

    Empty text yields only the end-of-text token. Ties on the curve key are ordered by document id.
    """
    configure_arrow_batch_size(spark)
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return queries.with_checksums(
        pack_documents(docs, tokenizer_path, end_id=queries.PACKING_END_ID)
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_files(stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest everything but the text in a `document` struct to avoid column name collisions."""
    metadata = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", metadata.alias("document"))


def _unnest_document(nested_df: DataFrame, **overrides: Column) -> DataFrame:
    document = col("document")
    names = nested_df.schema["document"].dataType.names
    return nested_df.select(
        *(overrides.get(name, document[name]).alias(name) for name in names)
    )


def _unnest_with_text(nested_df: DataFrame, text_column: str) -> DataFrame:
    return _unnest_document(
        nested_df, text=col(text_column), n_chars=length(text_column).cast("bigint")
    )
