"""Test SimHash near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from brandledger.llm import queries
from brandledger.llm.simhash import (
    find_fingerprint_edges,
    build_covering_masks,
    drop_near_duplicates,
    group_by_simhash,
)
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    prose,
    load_sample_table,
    table,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]


def brute_force_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        [fp for _, fp in fingerprints],
        find_near_duplicate_pairs(fp for _, fp in fingerprints),
    )
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            d,
            fp,
            min(
                (i for i, other_fp in rows_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for d, fp in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_combination_of_differing_bits(radius):
    masks = build_covering_masks(radius)
    for bit_positions in combinations(range(64), radius):
        assert any(
            mask & sum(1 << position for position in bit_positions) == 0
            for mask in masks
        )


def test_two_mask_rounds_leave_at_most_twelve_bits_unmasked():
    unmasked = [
        ~(mask | submask) % 2**64
        for mask in build_covering_masks(2)
        for submask in build_covering_masks(2, ~mask)
    ]
    assert max(bits.bit_count() for bits in unmasked) == 12


@pytest.mark.parametrize("crowd", [3, 256])
def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, spark_conf, crowd
):
    spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(crowd)
    fingerprints = [-1, 0, *(0x1234_5678_9ABC_DE00 + n for n in range(256))]
    for _ in range(600):
        flip_mask = sum(
            1 << position for position in rng.sample(range(64), rng.randint(1, 3))
        )
        fingerprints.append((rng.choice(fingerprints) ^ flip_mask) % 2**64 - 2**63)
    edges = collect_sorted_rows(
        find_fingerprint_edges(table(spark, zip(fingerprints), "node bigint"), 2, crowd)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(edges) < (49 if crowd == 3 else 7) * len(fingerprints)


def test_fingerprints_and_groups_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows() + [
        (60, prose(49, 199_990)),
        (61, prose(50).upper()),
        (62, "ONE"),
    ]
    actual = collect_sorted_rows(
        group_by_simhash(documents(spark, rows, "node", "fingerprint", "component"))
    )
    assert sorted(
        (str(doc_id), fp % 2**64, str(group_id)) for doc_id, fp, group_id in actual
    ) == sorted(
        (str(doc_id), fp, str(group_id))
        for doc_id, fp, group_id in brute_force_dedup(rows)
    )
    assert {
        doc_id: group_id for doc_id, _, group_id in actual if doc_id in (4, 60, 62)
    } == {4: 0, 60: 49, 62: 5}


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (8, None),
        (7, ""),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows, "node", "identity", "first")
    )
    assert deduped_df.columns == ["doc_id", "text", "node", "identity", "first"]
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "text"),
        [(3, a), (3, b), (7, ""), (None, c)],
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(group_by_simhash(documents(spark, []))) == []


def test_duplicates_report_matches_brute_force(spark):
    expected = brute_force_dedup(
        collect_sorted_rows(load_sample_table("documents"), "doc_id", "text")
    )
    actual = collect_sorted_rows(
        queries.text_duplicates(spark, get_sample_data_dir("sf0.01"))
    )
    assert actual == [
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    ]
