import re

import pytest
from tallyhouse.governance.lineage import (
    column_report_impact,
    lineage_neighbourhood,
    lineage_trace,
)
from tallyhouse.governance.ontology import (
    OntologyQuery,
    run_ontology_queries,
    mapping_filter_check,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def catalogue(source_of) -> str:
    # The owner names are fictional.
    return source_of(
        catalog_entries=[
            {
                "name": "gl.books",
                "description": "The Ledger",
                "domain": "Finance",
                "tags": ["Financial"],
            },
            {
                "name": "gl.ledger",
                "domain": "Finance",
                "tags": ["Financial", "Regulatory"],
            },
            {"name": "risk.ledger", "domain": "Risk"},
            {"entry_type": "owner", "name": "Ann Lee", "targets": ["gl.*"]},
            {"entry_type": "owner", "name": "Bo Chen", "targets": ["*"]},
        ]
    )


def test_lineage_neighbourhood_traverses_both_directions_and_handles_cycles(
    spark, source_of
):
    edges = [
        {"upstream": upstream, "downstream": downstream}
        for upstream, downstream in ("ab", "bc", "cb", "cd")
    ]
    neighbourhood_df = lineage_neighbourhood(
        spark,
        source_of(catalog_entries=[{"entry_type": "flow", "edges": edges}]),
        ["b"],
    )
    assert collect_sorted_rows(neighbourhood_df.drop("nearest")) == [
        ("downstream", "c", 1),
        ("downstream", "d", 2),
        ("upstream", "a", 1),
        ("upstream", "c", 1),
    ]


def test_lineage_trace_deduplicates_edges_and_collects_transformations(
    spark, source_of
):
    edge_specs = [
        ("ab", "load"),
        ("ab", "clean"),
        ("ab", "load"),
        ("bb", "loop"),
        ("bc", None),
        ("cb", None),
        ("be", None),
    ]
    edges = [
        {"upstream": nodes[0], "downstream": nodes[1], "transformation": transformation}
        for nodes, transformation in edge_specs
    ]
    source = source_of(catalog_entries=[{"entry_type": "flow", "edges": edges}])
    assert collect_sorted_rows(lineage_trace(spark, source, "a", towards="c")) == [
        ("a", "b", 1, ["clean", "load"]),
        ("b", "c", 2, []),
        ("c", "b", 3, []),
    ]
    backward_edges = collect_sorted_rows(
        lineage_trace(spark, source, "e", "backward"), "upstream", "downstream", "depth"
    )
    assert backward_edges == [
        ("a", "b", 2),
        ("b", "c", 3),
        ("b", "e", 1),
        ("c", "b", 2),
    ]
    edges_upstream_of_c = collect_sorted_rows(
        lineage_trace(spark, source, "e", "backward", towards="c"),
        "upstream",
        "downstream",
    )
    assert edges_upstream_of_c == [("a", "b"), ("b", "c"), ("c", "b")]
    assert lineage_trace(spark, source, "unknown").isEmpty()


def test_optional_groups_require_full_match_and_query_errors_are_isolated(
    spark, source_of
):
    triples = [
        "a is thing",
        "b is thing",
        "c is thing",
        "a at m",
        "m in t",
        "b at n",
        "a or x",
        "b or y",
    ]
    source = source_of(
        ontology_triples=[
            dict(zip(("subj", "pred", "obj"), triple.split())) for triple in triples
        ]
    )
    invalid_result, valid_result = run_ontology_queries(
        spark,
        source,
        [
            OntologyQuery(["?x is"]),
            OntologyQuery(["?x is thing"], ["?x at ?m . ?m in ?place", "?x or ?place"]),
        ],
    )
    assert "needs a subject" in invalid_result.error
    assert (valid_result.variables, valid_result.row_count) == (["x", "m", "place"], 3)
    assert collect_sorted_rows(valid_result.rows) == [
        ("a", "m", "t"),
        ("b", None, "y"),
        ("c", None, None),
    ]


def test_filter_check_flags_unknown_columns_and_ignores_string_literals(
    spark, source_of
):
    cases = {
        "report_type = 'LCR'": (["report_type"], ["report_type"]),
        "code = 'report_type' and Code Is not NULL": (["Code", "code"], ["Code"]),
        "code = 'it''s missing' OR code LIKE 'open to the end": (["code"], []),
        "lower(code) = x'00'y AND upper (code) BETWEEN 1e5 AND .5": (
            ["code", "upper", "x", "y"],
            ["upper", "x", "y"],
        ),
        "id IN (select id FROM risk.other WHERE kind AND code)": (
            ["code", "id", "kind"],
            ["code"],
        ),
        "id IN (SELECT id FROM nowhere)": (["id"], ["id"]),
        "id IN (SELECT code) OR t.id FROM": (["code", "id", "t.id"], ["t.id"]),
        "TRUE": ([], []),
        "": ([], []),
    }
    triples = [
        ("m", "map:dataset", "risk.reports"),
        *(("m", "map:filter", filter_expr) for filter_expr in cases),
    ]
    triples += [("no_dataset", "map:filter", "x"), *triples]
    source = source_of(
        ontology_triples=[
            dict(zip(("subj", "pred", "obj"), triple)) for triple in triples
        ],
        catalog_entries=[
            {
                "name": "risk.reports",
                "dataset_columns": [{"name": "id"}, {"name": "code"}, None],
            },
            {
                "name": "risk.other",
                "dataset_columns": [{"name": "id"}, {"name": "kind"}],
            },
        ],
    )
    actual = collect_sorted_rows(
        mapping_filter_check(spark, source).drop("mapping", "dataset")
    )
    assert actual == sorted(
        (filter_expr, referenced, unknown, not unknown)
        for filter_expr, (referenced, unknown) in cases.items()
    )


def test_column_report_impact_handles_cycles_and_reports_containing_the_column(
    spark, source_of
):
    downstream_report = "warehouse_reporting.far"
    direct_report = "warehouse_reporting.own"
    edges = [
        ("gl.b", "x"),
        ("crm.a", "x"),
        ("plain", "gl.b"),
        ("x", "gl.b"),
        ("x", downstream_report),
        ("x", None),
    ]
    column_by_dataset = {
        "gl.b": "sort_code",
        "crm.a": "sort_code",
        "plain": "sort_code",
        direct_report: "sort_code",
        "x": "other",
    }
    datasets = [
        {"name": name, "dataset_columns": [{"name": column}] * 2}
        for name, column in column_by_dataset.items()
    ]
    flow = {
        "entry_type": "flow",
        "edges": [
            {"upstream": upstream, "downstream": downstream}
            for upstream, downstream in edges
        ],
    }
    assert collect_sorted_rows(
        column_report_impact(
            spark, source_of(catalog_entries=[*datasets, flow]), ["sort_code"]
        )
    ) == [
        ("sort_code", downstream_report, 3, 2, "crm.a", ["crm", "gl", "plain"]),
        ("sort_code", direct_report, 1, 0, direct_report, ["warehouse_reporting"]),
    ]
