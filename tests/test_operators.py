"""Test the distributed algorithms against brute-force reference implementations."""

import random
from collections import deque
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyhouse.compliance.customers import fuzzy_match_names
from tallyhouse.compliance.monitoring import Thresholds, aml_rapid_movement
from tallyhouse.finance.payments import fx_convert_payments
from tallyhouse.governance.ontology import ontology_match
from tallyhouse.operators.graph import connected_components, find_reachable_nodes
from tallyhouse.operators.ordered import add_row_numbers, add_running_aggregates
from tallyhouse.streaming.feeds import SESSIONS_SCHEMA, merge_sessions
from tests.comparing import edit_distance, collect_sorted_rows


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def tangle(rng) -> list[tuple[int, int]]:
    """Return an edge list with cycles, self-loops, duplicate edges and multiple components."""
    edges = [(rng.randrange(70), rng.randrange(70)) for _ in range(85)]
    return [*edges, *edges[:5], (3, 3), (99, 99)]


def compute_bfs_depths(origin: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    depths, queue = {origin: 0}, deque([origin])
    while queue:
        node = queue.popleft()
        for src, dst in edges:
            if src == node and dst not in depths:
                depths[dst] = depths[node] + 1
                queue.append(dst)
    return depths


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src int, dst int")


def make_nodes_df(spark, nodes):
    return spark.createDataFrame([(node,) for node in nodes], "node int")


def test_running_sum_handles_hot_key_spanning_partitions(spark, rng, many_slices):
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), step, rng.randint(-9, 9))
        for step in range(400)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step int, value bigint"
    )
    result_df = add_running_aggregates(df, ["key"], ["step"], {"value": F.sum})
    expected = {}
    for key in ("hot", "a", "z", None):
        steps, values = zip(
            *((step, value) for row_key, step, value in rows if row_key == key)
        )
        expected.update(zip(steps, accumulate(values)))
    assert collect_sorted_rows(result_df, "step", "value") == sorted(expected.items())


def test_row_numbers_are_consecutive_across_partitions(spark, rng, many_slices):
    values = rng.sample(range(10_000), 300)
    numbered_df = add_row_numbers(
        make_nodes_df(spark, values), [desc("node")], "position", after=40
    )
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(values, reverse=True), 41)
    )


@pytest.mark.parametrize("origins", [range(100), [0, 3, 5, 8, 13, 13, 99, 500]])
def test_shortest_paths(spark, tangle, origins):
    result_df = find_reachable_nodes(
        make_edges_df(spark, tangle), make_nodes_df(spark, origins)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (origin, node, depth)
        for origin in set(origins)
        for node, depth in compute_bfs_depths(origin, tangle).items()
    )


@pytest.mark.parametrize("nearest_only", [False, True])
def test_traversal_has_no_depth_limit(spark, nearest_only):
    chain_df = make_edges_df(spark, list(pairwise(range(257))))
    origin_df = make_nodes_df(spark, [0])
    assert collect_sorted_rows(
        find_reachable_nodes(chain_df, origin_df, nearest_only)
    ) == [(0, node, node) for node in range(257)]


def test_nearest_origin_breaks_ties_by_lowest_id(spark, tangle):
    edges = [*tangle, (201, 200), (202, 200)]
    origins = [202, 201, *range(0, 70, 6), 500]
    paths = sorted(
        (depth, origin, node)
        for origin in origins
        for node, depth in compute_bfs_depths(origin, edges).items()
    )
    expected = {node: (origin, node, depth) for depth, origin, node in reversed(paths)}
    result_df = find_reachable_nodes(
        make_edges_df(spark, edges), make_nodes_df(spark, origins), nearest_only=True
    )
    assert collect_sorted_rows(result_df) == sorted(expected.values())


def test_traversal_avoids_cartesian_product_of_hub_neighbours(spark):
    """Joining the hub's incoming and outgoing edges would produce ten billion rows."""
    spokes_df = spark.range(1, 100_001)
    spoke = col("id").cast("int")
    hub = lit(0)
    edges_df = spokes_df.select(-spoke, hub).union(spokes_df.select(hub, spoke))
    multi_source_df = find_reachable_nodes(
        edges_df, spokes_df.select(-spoke), nearest_only=True
    )
    assert collect_sorted_rows(
        multi_source_df.where(col("node") > 0).groupBy("depth", "origin").count()
    ) == [(2, -100_000, 100_000)]
    single_source_df = find_reachable_nodes(edges_df, make_nodes_df(spark, [-1]))
    assert collect_sorted_rows(single_source_df.groupBy("depth").count()) == [
        (0, 1),
        (1, 1),
        (2, 100_000),
    ]


def test_hub_with_long_chain_causes_no_extra_iterations_or_row_rewrites(spark):
    spokes = [(spoke, 1000) for spoke in range(1001, 1031)] + [
        (1000, spoke) for spoke in range(1031, 1061)
    ]
    edges = [*pairwise(range(130)), *spokes, (1060, 0)]
    origins = {src for src, _ in edges}
    result_df = find_reachable_nodes(
        make_edges_df(spark, edges), make_nodes_df(spark, origins)
    )
    expected = sorted(
        (origin, *node_depth)
        for origin in origins
        for node_depth in compute_bfs_depths(origin, edges).items()
    )
    assert collect_sorted_rows(result_df) == expected
    assert spark.read.parquet(*result_df.inputFiles()).count() == len(expected)
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) <= 12


def test_connected_components(spark, rng, tangle):
    edges = [
        *tangle[:45],
        *pairwise(rng.sample(range(100, 200), 100)),
        *((300, leaf) for leaf in range(250, 290)),
    ]
    undirected_edges = [
        (a, b) for edge in edges for a, b in (edge, edge[::-1]) if a != b
    ]
    expected = sorted(
        {
            (node, min(compute_bfs_depths(node, undirected_edges)))
            for node, _ in undirected_edges
        }
    )
    assert (
        collect_sorted_rows(connected_components(make_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("share", ["0.5", "0.9", "1"])
def test_rapid_movement_matches_brute_force_credit_debit_pairing(
    spark, source_of, rng, many_slices, share
):
    thresholds = Thresholds(
        rapid_amount=Decimal("0.05"), rapid_share=Decimal(share), rapid_hours=6
    )
    rows = [
        (
            txn_id,
            rng.choice([1, 1, 2]),
            datetime(2024, 7, 1, rng.randrange(24)),
            Decimal(rng.randint(-130, 130)) / 100,
        )
        for txn_id in range(500)
    ]
    source = source_of(
        bank_accounts=[{"customer_id": 1}, {"customer_id": 2}],
        bank_transactions=[
            dict(zip(("txn_id", "account_id", "txn_timestamp", "amount"), row))
            for row in rows
        ],
    )
    expected = []
    for credit_id, credit_account, credit_ts, credit_amount in rows:
        debits = [
            (debit_ts, debit_id)
            for debit_id, debit_account, debit_ts, debit_amount in rows
            if debit_account == credit_account
            and credit_amount * thresholds.rapid_share <= -debit_amount <= credit_amount
            and credit_ts
            < debit_ts
            <= credit_ts + timedelta(hours=thresholds.rapid_hours)
        ]
        expected += (
            [(credit_id, min(debits)[1])]
            if debits and credit_amount >= thresholds.rapid_amount
            else []
        )
    assert expected
    assert (
        collect_sorted_rows(
            aml_rapid_movement(spark, source, thresholds),
            "credit_txn_id",
            "debit_txn_id",
        )
        == expected
    )


@pytest.mark.parametrize("min_score", [55, 70, 100])
def test_fuzzy_match_finds_all_pairs_meeting_min_score(spark, rng, min_score):
    names, watchlist = (
        {"".join(rng.choices("aaabé😀", k=rng.randrange(16))) for _ in range(150)}
        for _ in range(2)
    )
    dfs = (
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
        for texts in (names, watchlist)
    )
    scored_pairs = [
        (name, candidate, edit_distance(name, candidate))
        for name in names
        for candidate in watchlist
        if name and candidate
    ]
    expected = [
        pair
        for pair in scored_pairs
        if 100 * pair[2] <= (100 - min_score) * max(len(pair[0]), len(pair[1]))
    ]
    assert expected
    assert collect_sorted_rows(
        fuzzy_match_names(*dfs, min_score), "name", "listed", "edit_distance"
    ) == sorted(expected)


def test_fuzzy_match_filters_by_length_without_truncating_long_names(spark, rng):
    long_name, longer_name, longest_name = (
        "".join(rng.choices("abcdefgh ", k=length))
        for length in (600, 200_000, 500_000)
    )
    names = [long_name, longer_name, "ann lee"]
    watchlist = [long_name[:-100] + "x" * 100, "anne lee", longest_name]
    dfs = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in (names, watchlist)
    )
    assert collect_sorted_rows(fuzzy_match_names(*dfs, 70), "edit_distance") == [
        (1,),
        (100,),
    ]


def test_sessions_merge_when_nested_or_within_gap(spark):
    def make_timestamp(minutes: float) -> datetime:
        return datetime(1969, 12, 31, 23) + timedelta(minutes=minutes)

    intervals = [
        (0, 0),
        (30, 30),
        (60.001, 60.001),
        (100, 400),
        (150, 160),
        (430, 430),
        (461, 461),
    ]
    sessions_df = spark.createDataFrame(
        [
            (1, make_timestamp(start), make_timestamp(end), 1, 0, None, 0)
            for start, end in intervals
        ],
        SESSIONS_SCHEMA,
    )
    merged_df = merge_sessions(sessions_df, timedelta(minutes=30))
    assert collect_sorted_rows(
        merged_df, "session_start", "session_end", "interaction_count"
    ) == [
        (make_timestamp(0), make_timestamp(30), 2),
        (make_timestamp(60.001), make_timestamp(60.001), 1),
        (make_timestamp(100), make_timestamp(430), 3),
        (make_timestamp(461), make_timestamp(461), 1),
    ]


def test_sunday_payment_uses_friday_fx_rate(spark, source_of):
    thursday, friday, monday = (date(2024, 7, day) for day in (4, 5, 8))
    source = source_of(
        payments=[
            {"currency": "EUR", "payment_ts": datetime(2024, 7, day)}
            for day in (4, 5, 7, 7)
        ],
        reference_data=[
            {
                "ref_type": "currency",
                "code": "EUR",
                "rates": [(friday, Decimal(5)), (monday, Decimal(8))],
            },
            {"ref_type": "currency", "code": "USD", "rates": [(thursday, Decimal(4))]},
        ],
    )
    assert collect_sorted_rows(
        fx_convert_payments(spark, source), "payment_id", "spot_rate"
    ) == [(1, None), (2, 5), (3, 5), (4, 5)]


def test_triple_patterns(spark, source_of):
    triples = [
        ("a", "is", "b"),
        ("a", "is", "b"),
        ("b", "is", "b"),
        ("b", "label", "Bee hive"),
    ]
    source = source_of(
        ontology_triples=[
            dict(zip(("subj", "pred", "obj"), triple)) for triple in triples
        ]
    )
    assert collect_sorted_rows(ontology_match(spark, source, ["?x is ?x"])) == [("b",)]
    assert collect_sorted_rows(
        ontology_match(
            spark,
            source,
            ["?x is ?y", "?y label Bee hive"],
            optional=["?x label ?name"],
        )
    ) == [
        ("a", "b", None),
        ("b", "b", "Bee hive"),
    ]
    assert collect_sorted_rows(
        ontology_match(spark, source, ["?x is ?y", "?z label ?name"])
    ) == [
        ("a", "b", "b", "Bee hive"),
        ("b", "b", "b", "Bee hive"),
    ]
