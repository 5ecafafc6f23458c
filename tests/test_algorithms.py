"""Test the general-purpose operators against brute-force results on multi-partition data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import desc

from brandledger.operators import graphs, grouping, matching, sampling
from brandledger.operators.hierarchies import Hierarchy
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spread_out")


def test_running_totals_accumulate_across_partitions_of_a_large_group(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaaaabc"), n, rng.randint(-5, 9)) for n in range(400)]
    df = spark.createDataFrame(rows, "team string, n int, points long")
    result = grouping.with_running_totals(df, ["team"], [desc("n")], won="points")
    expected = []
    for team in "abc":
        team_rows = [row for row in reversed(rows) if row[0] == team]
        running_totals = list(accumulate(row[2] for row in team_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(team_rows, running_totals)
        ]
    assert collect_sorted_rows(result) == sorted(expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    ids = [rng.getrandbits(64) - 2**63 for _ in range(700)]
    chain_nodes = ids[:300]
    star_nodes = ids[300:600]
    random_nodes = ids[600:]
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], leaf) for leaf in star_nodes),
        *((rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(60)),
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected.update(dict.fromkeys(merged, merged))

    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    actual = defaultdict(list)
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, set(expected.values())))


def test_hierarchy_matches_bfs_on_trees_cycles_and_multiple_parents(spark):
    rng = random.Random(3)
    edges = [(n, rng.randrange(max(n - 4, 0), n)) for n in range(1, 60) if n != 30]
    edges += [(0, 7), (50, 12), (41, 33), (30, 45), (45, 2), (5, 5), (9, 99)]
    edges += [*pairwise(range(60, 72)), (71, 67), (72, 73), (73, 72)]
    descendants = defaultdict(dict)
    for member in range(75):
        visited, frontier, distance = set(), {member}, 0
        while frontier:
            for node in frontier:
                descendants[node][member] = distance
            visited = visited | frontier
            distance = distance + 1
            frontier = (
                {parent for child, parent in edges if child in frontier}
                - visited
                - {99}
            )
    nodes = spark.range(75).selectExpr("id AS node", "id * id AS amount")
    hierarchy = Hierarchy(
        nodes, spark.createDataFrame(edges, "member long, ancestor long")
    )
    assert collect_sorted_rows(
        hierarchy.totals(), "node", "family_size", "depth", "amount"
    ) == [
        (node, len(distances), max(distances.values()), sum(n * n for n in distances))
        for node, distances in sorted(descendants.items())
    ]
    expected_pairs = sorted(
        (member, node)
        for node, distances in descendants.items()
        for member in distances
    )
    assert (
        collect_sorted_rows(hierarchy.lineages(nodes.selectExpr("node AS member")))
        == expected_pairs
    )


def test_deep_chain_rollup_avoids_materializing_transitive_closure(spark, rows_moved):
    nodes = spark.range(10_001).toDF("node")
    actual = []
    edges = nodes.selectExpr("node AS member", "node + 1 AS ancestor")
    _, rows_written = rows_moved(
        lambda: actual.extend(collect_sorted_rows(Hierarchy(nodes, edges).totals()))
    )
    assert actual == [(node, node, node + 1) for node in range(10_001)]
    assert rows_written < 20 * len(actual)


def test_prefilter_stays_selective_with_outlier_key(spark):
    keys_df = spark.createDataFrame([(-5,), (999_000,), (None,)], "id long")
    filtered_df = grouping.prefilter_by_keys(spark.range(-10, 1_000_000), keys_df, "id")
    assert filtered_df.where("id IN (-5, 999000)").count() == 2
    assert filtered_df.count() < 10_000


def test_transitive_closure_of_deep_chain_with_shortcut_and_cycle(spark):
    edges = [*pairwise(range(24)), (3, 9), (3, 9), (23, 20), (5, 5), (30, 31), (31, 30)]
    expected = []
    for member in {child for child, _ in edges}:
        visited, frontier, distance = {member}, {member}, 0
        while (
            frontier := {parent for child, parent in edges if child in frontier}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [(member, ancestor, distance) for ancestor in frontier]
    result = graphs.transitive_closure(
        spark.createDataFrame(edges, "member long, ancestor long")
    )
    assert collect_sorted_rows(result) == sorted(expected)
    # The optimizer's size estimate must not compound across the iterative joins.
    assert (
        int(str(result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 2**20
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def assert_nearest_names(spark, input_names, known_names):
    def compute_distance(left, right):
        return edit_distance(left.lower().strip(" "), right.lower().strip(" "))

    expected = []
    for name in set(input_names) - set(known_names):
        distance, best_match = min(
            (compute_distance(name, candidate), candidate) for candidate in known_names
        )
        expected.append(
            (name, best_match, distance) if distance <= 2 else (name, None, None)
        )
    dfs = [
        spark.createDataFrame(zip([*names, None]), "name string")
        for names in (input_names, known_names)
    ]
    assert collect_sorted_rows(matching.nearest_names(*dfs)) == sorted(expected)


def test_fuzzy_match_finds_names_within_two_edits_at_any_length(spark):
    # Synthetic names with random typos.
    rng, alphabet = random.Random(3), "abBé日😀 "
    lengths = [0, 1, 2, 3, 5, 9, *range(37, 44), 70]
    known_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths * 2]

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            index = rng.choice([0, len(name), rng.randint(0, len(name))])
            name = (
                name[:index]
                + rng.choice(["", "", *alphabet])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    assert_nearest_names(
        spark, [add_typos(name) for name in known_names * 8], known_names
    )


def test_fuzzy_match_breaks_ties_lexicographically(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("aabBc", k=rng.randint(4, 10))) for _ in range(500)]
    assert_nearest_names(spark, names[150:], names[:150])


@pytest.fixture
def lottery(spark):
    """Return 200 days of rows, each with 30 duplicates of ticket 0 and 30 unique tickets."""
    days = [datetime(2025, 1, 1) + timedelta(days=n) for n in range(200)]
    rows = [(day, ticket) for day in days for ticket in [0] * 30 + list(range(1, 31))]
    return spark.createDataFrame(rows, "drawn timestamp_ntz, ticket int")


def test_duplicate_rows_are_sampled_independently(lottery):
    sample = collect_sorted_rows(
        sampling.sample_per_day(lottery, "drawn", size=10, seed=1), "day", "ticket"
    )
    assert set(Counter(day for day, _ in sample).values()) == {10}
    duplicates_per_day = Counter(day for day, ticket in sample if ticket == 0)
    assert duplicates_per_day.total() == pytest.approx(1000, abs=80)
    # Duplicates sampled as a group would be all or none of a day's sample, rather than about half.
    assert sum(3 <= count <= 7 for count in duplicates_per_day.values()) > 160


def test_sample_depends_on_seed_but_not_partitioning(lottery):
    def collect_sample(df, seed):
        return collect_sorted_rows(
            sampling.sample_per_day(df, "drawn", size=3, seed=seed)
        )

    assert (
        collect_sample(lottery.repartition(5), 1)
        == collect_sample(lottery, 1)
        != collect_sample(lottery, 2)
    )
