"""Removing lines that many documents share, by probing a sharded minimal perfect hash.

Line hashes are counted, and each shard of the distinct hashes becomes a perfect hash with three
arrays: a fingerprint that rejects strangers, the number of documents, and the document that keeps
the line. A line of only one document needs no slot, since a failed probe says as much.

The index grows with the corpus, so it is never broadcast. Documents are stored in blocks instead,
with their hashes. A block sends each shard one parcel of its distinct hashes, and gets back those
that the arrays know as repeated. A common line thus travels once per block, and no text is
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from brandledger.functions.expressions import named
from brandledger.llm.arrays import RaggedArray, lengths_to_offsets
from brandledger.llm.batches import (
    with_computed_columns,
    arrow_schema,
    to_record_batch,
    map_sub_batches,
    temp_column_name,
)
from brandledger.llm.hashing import hash128
from brandledger.llm.perfect_hash import PerfectHash
from brandledger.sources.workspace import materialize_bucketed, materialize_to_files

SHARD_SCHEMA = "shard bigint, words binary, sizes array<bigint>, prints binary, counts binary, keepers binary"
LOOKUP_SCHEMA = "block bigint, shard bigint, hashes binary, keepers binary"
DROPPED_LINES_SCHEMA = "block bigint, dropped array<binary>"
RESULT_SCHEMA = "kept_text string, n_lines bigint, n_dropped bigint"
# A line's hash is its address and then its fingerprint.
HASH, LINE_NUMBER = np.dtype("V16"), np.dtype("<u4")
MIN_LENGTH, SHARD_LINES = 20, 2**20
MAX_COUNT = 2**32 - 1
# Rows with a null id count as one document that comes before all others.
DOC_ID_EXPR = f"coalesce(bigint(doc_id), {-(2**63)}L)"


@dataclass(frozen=True)
class LineIndex:
    """The `n_lines` lines that two or more documents share, in `n_shards` rows of arrays."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_length: int


def build_line_index(
    docs: DataFrame, *, min_length: int = MIN_LENGTH, shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Count the documents of every line key of at least `min_length` code points.

    A key is the line without ASCII white space at its ends and with A to Z in lower case. Rows that
    share an id are one document. Shards hold about `shard_lines` lines, however often those occur.
    """
    documents = docs.select("text", *named(document=DOC_ID_EXPR))
    hashed = with_computed_columns(
        documents, lambda text: _compute_line_keys(text, min_length), "hashes binary"
    )
    return _build_index_from_hashes(hashed, min_length, shard_lines)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    *,
    min_documents: int = 3,
    block_runs: int = 64,
    task_probes: int = 2**19,
) -> DataFrame:
    """Add `kept_text`, without the lines found in `min_documents` or more documents.

    The document with the largest id keeps such a line, as often as it has it. Also adds `n_lines`
    and `n_dropped`; an empty text is one empty line. `index` defaults to that of `docs` itself.

    The remaining parameters only divide the work. A block holds `block_runs` runs of texts, and a
    shard is copied until each copy answers about `task_probes` hashes at most.
    """
    if min_documents < 2:
        raise ValueError(
            f"a repeated line needs at least two documents: {min_documents}"
        )
    min_length = index.min_length if index else MIN_LENGTH
    block = temp_column_name()
    keys = temp_column_name()
    dropped = temp_column_name()
    stored = materialize_bucketed(
        _with_blocks_and_keys(docs, block, keys, min_length, block_runs), block
    )
    hashed = stored.select(f"{keys}.*", *named(block=block, document=DOC_ID_EXPR))
    index = index or _build_index_from_hashes(hashed, min_length, SHARD_LINES)
    verdicts = _find_lines_to_drop(
        hashed, _lookup_repeated_lines(hashed, index, min_documents, task_probes)
    )
    # Unlike an index into the array, a generator can't be put off until each row has a copy of it.
    own_verdict = explode(F.slice(dropped, col(f"{keys}.number") + 1, 1))
    judged = stored.join(verdicts.toDF(block, dropped).hint("shuffle_hash"), block)
    judged = judged.withColumn(dropped, own_verdict).drop(block, keys)
    return with_computed_columns(
        judged, _remove_lines, RESULT_SCHEMA, dropped=col(dropped)
    ).drop(dropped)


class _IndexShard:
    """One row of the index, ready for probing."""

    def __init__(self, row: Mapping) -> None:
        self.function = PerfectHash(np.frombuffer(row["words"], "<u8"), row["sizes"])
        self.prints = np.frombuffer(row["prints"], "<u8")
        self.counts = np.frombuffer(row["counts"], "<u4")
        self.keepers = np.frombuffer(row["keepers"], "<i8")

    def probe(
        self, hashes: np.ndarray, min_documents: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is repeated, and the keepers of those that are."""
        keys = hashes.view("<u8").reshape(-1, 2)
        slots = self.function.slots(keys)
        is_known = (slots >= 0) & (self.prints[slots] == keys[:, 1])
        is_repeated = is_known & (self.counts[slots] >= min_documents)
        return is_repeated, self.keepers[slots[is_repeated]]


def _compute_line_keys(texts: pa.Array, min_length: int) -> dict[str, pa.Array]:
    """For each text, the `hashes` of the keys that are long enough, and their `lines`."""
    split = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(split.flatten()))
    counted = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    firsts = split.offsets.to_numpy()
    digests = hash128(keys.take(counted))
    hashes = RaggedArray(digests.ravel().view(HASH), np.searchsorted(counted, firsts))
    lines = RaggedArray(
        (counted - firsts[hashes.owners]).astype(LINE_NUMBER), hashes.offsets
    )
    return {"hashes": hashes.to_binary(), "lines": lines.to_binary()}


def _with_blocks_and_keys(
    docs: DataFrame, block: str, keys: str, min_length: int, runs: int
) -> DataFrame:
    """Add each row's `block`, and as `keys` its number there and its `_line_keys`."""
    # Each task has its own copy of these two.
    runs_done = filled = 0

    def prepare(text: pa.Array) -> dict:
        nonlocal runs_done, filled
        earlier_blocks, earlier_runs = divmod(runs_done, runs)
        runs_done, filled = runs_done + 1, len(text) + (filled if earlier_runs else 0)
        own = {
            "number": np.arange(filled - len(text), filled),
            **_compute_line_keys(text, min_length),
        }
        return {
            block: np.full(
                len(text), (TaskContext.get().partitionId() << 24) + earlier_blocks
            ),
            keys: pa.record_batch(own).to_struct_array(),
        }

    columns = f"{block} bigint, {keys} struct<number int, hashes binary, lines binary>"
    return with_computed_columns(docs, prepare, columns)


def _build_index_from_hashes(
    hashed: DataFrame, min_length: int, shard_lines: int
) -> LineIndex:
    def one_by_one(text: pa.Array, document: pa.Array) -> dict:
        hashes = RaggedArray.of_binary(text, HASH)
        halves = dict(
            zip(("address", "print"), hashes.values.view("<i8").reshape(-1, 2).T)
        )
        return {**halves, "document": document.take(hashes.owners)}

    documents = hashed.selectExpr("hashes AS text", "document")
    shared = materialize_to_files(
        map_sub_batches(
            documents, one_by_one, "address bigint, print bigint, document bigint"
        )
        .groupBy("address", "print")
        .agg(*named(count="count(DISTINCT document)", keeper="max(document)"))
        .where("count > 1")
    )
    n_lines = shared.count()
    schema = arrow_schema(SHARD_SCHEMA)
    n_shards = n_lines // shard_lines + 1

    def build(lines: pa.Table) -> pa.Table:
        keys = np.column_stack([lines["address"], lines["print"]]).view(np.uint64)
        function = PerfectHash.build(keys)
        by_slot = np.argsort(function.slots(keys))
        arrays = {
            "words": function.words,
            "prints": keys[by_slot, 1],
            "counts": np.minimum(lines["count"].to_numpy()[by_slot], MAX_COUNT).astype(
                "<u4"
            ),
            "keepers": lines["keeper"].to_numpy()[by_slot],
        }
        row = {"shard": lines["shard"][0].as_py(), "sizes": function.sizes}
        return pa.Table.from_pylist(
            [row | {n: a.tobytes() for n, a in arrays.items()}], schema
        )

    homes = shared.selectExpr("*", f"pmod(address, {n_shards}) AS shard")
    shards = materialize_to_files(
        homes.groupBy("shard").applyInArrow(build, SHARD_SCHEMA)
    )
    return LineIndex(shards, n_shards, n_lines, min_length)


def _lookup_repeated_lines(
    hashed: DataFrame, index: LineIndex, min_documents: int, task_probes: int
) -> DataFrame:
    """Per block and shard, the `hashes` of the block's repeated lines and their `keepers`."""
    n_shards = index.n_shards
    schema = arrow_schema(LOOKUP_SCHEMA)

    def ask(rows: pa.Table) -> pa.Table:
        distinct = RaggedArray.of_binary(
            _flatten_hashes(rows["hashes"]).unique(), HASH
        ).values
        homes = distinct.view("<i8")[::2] % n_shards
        shards, sizes = np.unique(homes, return_counts=True)
        hashes = RaggedArray.of_lengths(distinct[np.argsort(homes)], sizes).to_binary()
        parcels = {
            "block": np.full_like(shards, rows["block"][0].as_py()),
            "shard": shards,
        }
        return pa.table(to_record_batch({**parcels, "hashes": hashes}, schema))

    def answer(shard: pa.Table, parcels: pa.Table) -> pa.Table:
        if not (len(shard) and len(parcels)):
            return schema.empty_table()
        asked = RaggedArray.of_binary(parcels["hashes"].combine_chunks(), HASH)
        is_repeated, keepers = _IndexShard(shard.to_pylist()[0]).probe(
            asked.values, min_documents
        )
        found = {"hashes": asked.values[is_repeated], "keepers": keepers}
        sizes = asked.sums(is_repeated)
        parts = {
            name: RaggedArray.of_lengths(found[name], sizes).to_binary()
            for name in found
        }
        return pa.table(
            to_record_batch(
                {"block": parcels["block"].combine_chunks(), **parts}, schema
            )
        )

    (hash_bytes,) = hashed.selectExpr("zeroifnull(sum(length(hashes)))").first()
    copies = hash_bytes // (HASH.itemsize * n_shards * task_probes) + 1
    shards = index.shards.selectExpr("*", f"explode(sequence(0, {copies - 1})) AS copy")
    parcels = (
        hashed.select("block", "hashes")
        .groupBy("block")
        .applyInArrow(ask, LOOKUP_SCHEMA)
    )
    parcels = parcels.selectExpr("*", f"pmod(hash(block), {copies}) AS copy")
    meetings = shards.groupBy("shard", "copy").cogroup(parcels.groupBy("shard", "copy"))
    return materialize_to_files(meetings.applyInArrow(answer, LOOKUP_SCHEMA))


def _find_lines_to_drop(hashed: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per block, with the numbers of the lines `dropped` from each of its documents."""
    schema = arrow_schema(DROPPED_LINES_SCHEMA)

    def judge(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        lines = RaggedArray.of_binary(rows["lines"].combine_chunks(), LINE_NUMBER)
        keepers = RaggedArray.of_binary(
            answers["keepers"].combine_chunks(), "<i8"
        ).values
        found = pc.index_in(
            _flatten_hashes(rows["hashes"]), _flatten_hashes(answers["hashes"])
        )
        is_another_s = pc.not_equal(
            pc.take(keepers, found), rows["document"].take(lines.owners)
        )
        goes = is_another_s.fill_null(False).to_numpy()
        dropped = RaggedArray.of_lengths(
            lines.values[goes], lines.sums(goes)
        ).to_binary()
        listed = pa.ListArray.from_arrays([0, len(dropped)], dropped)
        return pa.table(
            to_record_batch(
                {"block": [rows["block"][0].as_py()], "dropped": listed}, schema
            )
        )

    return (
        hashed.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(judge, DROPPED_LINES_SCHEMA)
    )


def _remove_lines(text: pa.Array, dropped: pa.Array) -> dict:
    split = pc.split_pattern(text, "\n")
    gone = RaggedArray.of_binary(dropped, LINE_NUMBER)
    stays = RaggedArray(np.ones(len(split.values), bool), split.offsets.to_numpy())
    stays.values[stays.offsets[gone.owners] + gone.values] = False
    bounds = lengths_to_offsets(stays.lengths - gone.lengths)
    kept = pa.ListArray.from_arrays(bounds, split.values.filter(stays.values))
    return {
        "kept_text": pc.binary_join(kept, pa.scalar("\n", kept.type.value_type)),
        "n_lines": stays.lengths,
        "n_dropped": gone.lengths,
    }


def _flatten_hashes(hashes: pa.ChunkedArray) -> pa.Array:
    """The hashes in all these binary values, one by one."""
    values = RaggedArray.of_binary(hashes.combine_chunks(), HASH).values
    return RaggedArray(values, np.arange(len(values) + 1)).to_binary()
