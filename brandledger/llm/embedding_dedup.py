"""Find near-duplicate embeddings with an exact cosine similarity join; see `subspaces` for details.

Identical vectors are deduplicated into equivalence classes before the join. The first pass runs
range joins on just a block's few bytes of coordinates, and a class's full vector is shuffled only
to cells where it has a candidate. The second pass verifies candidates and emits only each class's
link count and a spanning forest, so large near-duplicate groups are never materialized as pairs. In
both passes, skewed cells are split into tiles for separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import greatest, least
from pyspark.sql.types import ArrayType, FloatType

from brandledger.functions.expressions import named
from brandledger.llm.arrays import RaggedArray
from brandledger.llm.batches import arrow_schema, to_record_batch
from brandledger.llm.fitting import sample_rows
from brandledger.llm.groups import with_group_minimum
from brandledger.llm.subspaces import Subspaces, row_norms
from brandledger.operators.graphs import union_find
from brandledger.sources.workspace import materialize_to_files

IS_VALID_VECTOR = """
    exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))
"""
DIGEST_EXPR = "struct(xxhash64(vector), xxhash64(size(vector), vector))"
CELL_KEYS = ["length", "block", "cell"]
CELL_ASSIGNMENT_SCHEMA = (
    "length int, block int, cell bigint, is_home boolean, node bigint"
)
ASSIGNMENT_BATCH_ROWS = 2048
# Tile cost, in vector components, of a point in its home cell and of a replica in another cell.
HOME_VALUES, VISITOR_VALUES = 16, 2


def group_similar_embeddings(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.95,
    block_width: int | None = None,
    cell_values: int = 2**19,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity, in double precision, is at least `min_cosine`.

    Returns each row's `vec_id`; `n_links`, the number of other rows linked directly;
    `component_id`, the minimum id in its connected component; and `kept`, true if it has that id.
    Duplicate rows link to each other. Vectors that are null, empty or zero, or contain a null,
    infinite or NaN component, are never linked, nor are vectors of different lengths. A row with a
    null id can be linked but is never kept.

    The remaining parameters only affect partitioning. `cell_values` is the target cost of a cell's
    home points in vector components, and the grid is fitted on at most `sample_size` vectors.
    """
    data_type = vectors.schema["embedding"].dataType
    is_float32 = (
        isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
    )
    vector_expr = (
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS vector"
    )
    hashed_df = vectors.selectExpr("vec_id", vector_expr).selectExpr(
        "*", f"if({IS_VALID_VECTOR}, {DIGEST_EXPR}, NULL) AS digest"
    )
    classes_df = materialize_to_files(
        hashed_df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*named(vector="first(vector)", copies="count(*)", first_id="min(vec_id)"))
        .selectExpr(
            "*", "size(vector) AS length", "monotonically_increasing_id() AS node"
        )
    )

    sample = (
        sample_rows(classes_df, "digest", sample_size)
        .select("length", "vector")
        .toArrow()
    )
    spaces = {}
    for length, count in (
        classes_df.groupBy("length").count().where("count > 1").collect()
    ):
        sample_matrix = _to_scaled_matrix(
            sample["vector"].filter(pc.equal(sample["length"], length)), length
        )
        n_cells = count * HOME_VALUES / cell_values
        spaces[length] = Subspaces.fit(
            sample_matrix, min_cosine, block_width, n_cells, seed
        )
    edges_df = materialize_to_files(
        _find_similarity_edges(classes_df, spaces, min_cosine, 4 * cell_values)
    )

    link_counts_df = edges_df.groupBy("node").agg(*named(partners="sum(partners)"))
    members_df = classes_df.drop("vector").join(link_counts_df, "node", "left")
    groups_df = with_group_minimum(
        members_df, edges_df.where("node <> neighbour"), least="first_id"
    )
    return hashed_df.join(groups_df, "digest", "left").selectExpr(
        "vec_id",
        "zeroifnull(copies - 1) + zeroifnull(partners) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "coalesce(vec_id = component_id, false) AS kept",
    )


def _find_similarity_edges(
    classes: DataFrame,
    spaces: Mapping[int, Subspaces],
    min_cosine: float,
    slice_values: int,
) -> DataFrame:
    """Return each linked `node` per tile, with its `partners` count and a connected `neighbour`."""

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_tile_candidates(tile, spaces[tile["length"][0].as_py()])

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, spaces[tile["length"][0].as_py()], min_cosine)

    weight = f"if(is_home, {HOME_VALUES}, {VISITOR_VALUES})"
    candidates_df = _tiles(
        _assign_cells(classes, spaces), weight, slice_values
    ).applyInArrow(find_candidates, CELL_ASSIGNMENT_SCHEMA)
    vectors_df = classes.select("node", "copies", "vector")
    tiles = _tiles(
        materialize_to_files(candidates_df.distinct()),
        "length",
        slice_values,
        vectors_df,
    )
    return tiles.applyInArrow(
        find_edges, "node bigint, partners bigint, neighbour bigint"
    )


def _tiles(
    placed: DataFrame, weight: str, slice_values: int, details: DataFrame | None = None
) -> GroupedData:
    """Join node `details`, split cells into slices of bounded `weight`, and group by slice pair."""
    # Materialize the skewed cells so Spark picks a join strategy from their actual size.
    slice_count = named(slices=f"int(ceil(sum({weight}) / {slice_values}))")
    skewed_cells_df = materialize_to_files(
        placed.groupBy(CELL_KEYS).agg(*slice_count).where("slices > 1")
    )
    return (
        (placed if details is None else placed.join(details, "node"))
        .join(skewed_cells_df, CELL_KEYS, "left")
        .fillna({"slices": 1})
        .selectExpr("*", "pmod(hash(node), slices) AS slice")
        .selectExpr("*", "explode(sequence(0, slices - 1)) AS other")
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("slices", "other")
        .groupBy(*CELL_KEYS, "low", "high")
    )


def _assign_cells(classes: DataFrame, spaces: Mapping[int, Subspaces]) -> DataFrame:
    """Assign each class to its home and replica cells, with its `point` in the cell's block."""
    schema = arrow_schema(schema_ddl := f"{CELL_ASSIGNMENT_SCHEMA}, point binary")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in spaces.keys() & set(batch["length"].unique().to_pylist()):
                group = batch.filter(pc.equal(batch["length"], length))
                for start in range(0, len(group), ASSIGNMENT_BATCH_ROWS):
                    for assignments in _iter_cell_assignments(
                        group.slice(start, ASSIGNMENT_BATCH_ROWS),
                        spaces[length],
                        length,
                    ):
                        yield to_record_batch(assignments, schema)

    return classes.select("length", "node", "vector").mapInArrow(assign, schema_ddl)


def _iter_cell_assignments(
    classes: pa.RecordBatch, space: Subspaces, length: int
) -> Iterator[dict]:
    projected = space.project(_to_scaled_matrix(classes["vector"], length))
    for block, points in enumerate(projected.transpose(1, 0, 2)):
        rows, cells, is_home = space.place(points, block)
        offsets = np.arange(len(rows) + 1) * space.width
        yield {
            **{name: classes[name].take(rows) for name in ("length", "node")},
            **{"block": np.full_like(cells, block), "cell": cells, "is_home": is_home},
            "point": RaggedArray(
                points[rows].astype(np.int8).ravel(), offsets
            ).to_binary(),
        }


def _find_tile_candidates(tile: pa.Table, space: Subspaces) -> pa.Table:
    """Return the cell assignments of points that have a candidate match in this tile."""
    coordinates = RaggedArray.of_binary(tile["point"].combine_chunks(), np.int8).values
    points = coordinates.reshape(-1, space.width).astype(np.float32)
    has_candidate = np.zeros(len(tile), bool)
    for sides in _get_join_sides(tile):
        for left, right, _ in space.range_join(points, *sides):
            has_candidate[left] = has_candidate[right] = True
    return tile.select([*CELL_KEYS, "is_home", "node"]).filter(has_candidate)


def _find_tile_edges(tile: pa.Table, space: Subspaces, min_cosine: float) -> pa.Table:
    length, block = (tile[name][0].as_py() for name in ("length", "block"))
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_scaled_matrix(tile["vector"], length)
    points = space.project(vectors).transpose(1, 0, 2).copy()
    norms = row_norms(vectors)
    link_counts = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for sides in _get_join_sides(tile):
        for left, right, is_match in space.range_join(points[block], *sides):
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_match &= cosines >= min_cosine
            for earlier_block in points[:block]:
                if is_match.any():
                    is_match &= ~space.are_close(
                        earlier_block[left], earlier_block[right]
                    )
            if is_match.any():
                link_counts[left] += is_match @ copies[right]
                link_counts[right] += copies[left] @ is_match
                rows, columns = np.nonzero(is_match & (root[left, None] != root[right]))
                root = union_find(root, np.stack([left[rows], right[columns]]))
    has_links = link_counts > 0
    return pa.table(
        {"node": nodes, "partners": link_counts, "neighbour": nodes[root]}
    ).filter(has_links)


def _get_join_sides(tile: pa.Table) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """Return the row indices to join. Replica pairs are compared in a home cell instead."""
    is_home = tile["is_home"].to_numpy()
    if tile["low"][0] == tile["high"][0]:
        home_rows = np.flatnonzero(is_home)
        replica_rows = np.flatnonzero(~is_home)
        return [(home_rows, None), (home_rows, replica_rows)]
    is_low = pc.equal(tile["slice"], tile["low"]).to_numpy()
    return [
        (np.flatnonzero(is_low & is_home), np.flatnonzero(~is_low)),
        (np.flatnonzero(is_low & ~is_home), np.flatnonzero(~is_low & is_home)),
    ]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two so squares can't overflow."""
    rows = pc.list_flatten(vectors).to_numpy().reshape(-1, length).astype(float)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
