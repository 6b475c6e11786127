"""Test triple pattern matching against a brute-force reference implementation."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.governance.patterns import match_graph_pattern
from tests.comparing import get_physical_plan

PATTERN_QUERIES = {
    "triangle": (["?a p ?b", "?b p ?c", "?a p ?c"], []),
    "triangle_with_a_tail": (["?d q ?a", "?a p ?b", "?b q ?c", "?c p ?a"], []),
    "square": (["?a p ?b", "?b q ?c", "?c p ?d", "?d q ?a"], []),
    "cycle_through_a_predicate": (["?a ?how ?b", "?b ?how ?c", "?c p ?a"], []),
    "independent": (["?a rare ?b", "?c rare ?d", "?d p ?e"], []),
    "constants_only": (["?a rare ?b", "n0 rare n1"], [["n1 rare n0"]]),
    "chained_groups": (
        ["?a p ?a"],
        [["?a rare ?b"], ["?b q ?c"], ["?c rare ?d", "?b p ?e"]],
    ),
    "unrelated_groups": (["?a rare ?b"], [["?c absent ?d"], ["?d rare ?e"]]),
    "optional_triangle": (["?a rare ?z"], [["?a p ?b", "?b p ?c", "?a p ?c"]]),
    "odd_terms": (
        ["?a.x p ?A.x"],
        [[("?a.x", "says so", "Yes . No")], ["?A.x note One . Two", "?A.x q ?c"]],
    ),
}


def brute_force_pattern_matches(
    triples: list[tuple], where: list, optional: list
) -> set[frozenset]:
    def extend_solution(solution: dict, patterns: list) -> list[dict]:
        if not patterns:
            return [solution]
        terms = (
            patterns[0].split(maxsplit=2)
            if isinstance(patterns[0], str)
            else patterns[0]
        )
        matches = []
        for triple in triples:
            bindings = dict(solution)
            values = [
                bindings.setdefault(term[1:], value) if term[0] == "?" else term
                for term, value in zip(terms, triple)
            ]
            if values == list(triple):
                matches += extend_solution(bindings, patterns[1:])
        return matches

    solutions = extend_solution({}, where)
    for group in optional:
        solutions = [
            bindings
            for solution in solutions
            for bindings in extend_solution(solution, group) or [solution]
        ]
    return {frozenset(solution.items()) for solution in solutions}


@pytest.fixture(scope="module")
def triples() -> list[tuple]:
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(9)]
    edges = [
        (rng.choice([*nodes, "n0", "n0"]), rng.choice("pq"), rng.choice(nodes))
        for _ in range(70)
    ]
    self_loops = [(node, "p", node) for node in nodes[:4]]
    special_cases = [
        ("n0", "rare", "n1"),
        ("n2", "rare", "end"),
        ("n1", "says so", "Yes . No"),
        ("n2", "note", "One . Two"),
    ]
    return [*edges, *self_loops, *special_cases, *edges[:5]]


@pytest.fixture(scope="module")
def answers(spark, triples) -> dict[str, list]:
    triples_df = (
        spark.createDataFrame(triples, "subj string, pred string, obj string")
        .coalesce(1)
        .cache()
    )
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                PATTERN_QUERIES,
                pool.map(
                    lambda query: match_graph_pattern(triples_df, *query).collect(),
                    PATTERN_QUERIES.values(),
                ),
            )
        )


@pytest.mark.parametrize("name", PATTERN_QUERIES)
def test_solutions_match_brute_force(triples, answers, name):
    actual = [
        frozenset(item for item in row.asDict().items() if item[1] is not None)
        for row in answers[name]
    ]
    expected = brute_force_pattern_matches(triples, *PATTERN_QUERIES[name])
    assert expected and len(actual) == len(expected) and set(actual) == expected


def test_cross_join_respects_broadcast_threshold(spark, configure, triples):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    triples_df = spark.createDataFrame(triples, "subj string, pred string, obj string")
    assert "Broadcast" not in get_physical_plan(
        match_graph_pattern(triples_df, ["?a p ?b", "?c q ?d"], ["?e rare ?f"])
    )
