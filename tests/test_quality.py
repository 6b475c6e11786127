from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from tallyhouse.plans import scenarios as suite
from tallyhouse.plans.scenarios import Scenario, scenario_suite_run
from tallyhouse.quality.checks import (
    Assertion,
    Relationship,
    Rule,
    VolumeBound,
    dq_constraint_violations,
    dq_referential_integrity,
    dq_source_assertions,
    dq_value_lists,
    dq_volume_bounds,
)
from tallyhouse.quality.profiling import (
    dq_column_profile,
    dq_duplicate_keys,
    table_summary,
)
from tests.comparing import connect_duckdb, collect_sorted_rows


def test_invalid_assertion_does_not_block_others_in_same_scan(
    spark, source_of, warehouse
):
    assertions = [
        Assertion(
            1, "closed accounts", "accounts", count_if(col("status") == "closed")
        ),
        Assertion(
            2, "mistyped", "accounts", count_if("no_such_column"), severity="HIGH"
        ),
        Assertion(3, "any account", "accounts", count("*"), severity="HIGH"),
    ]
    source = source_of(bank_accounts=[{}])
    monday = datetime(2025, 1, 6, 3)
    tuesday = datetime(2025, 1, 7, 3)
    for run_time in (monday, tuesday, tuesday):
        result_df = dq_source_assertions(spark, source, warehouse, run_time, assertions)
    assert collect_sorted_rows(result_df, "assertion_no", "actual", "status") == [
        (1, 0, "PASS"),
        (2, None, "FAIL"),
        (3, 1, "FAIL"),
    ]
    summary_df = spark.read.parquet(f"{warehouse}/dq_source_summary")
    assert collect_sorted_rows(
        summary_df, "run_time", "status", "severity", "assertions"
    ) == [
        (run_time, *outcome)
        for run_time in (monday, tuesday)
        for outcome in (("FAIL", "HIGH", 2), ("PASS", None, 1))
    ]


def test_referential_integrity_passes_only_at_expected_orphan_count(spark, source_of):
    relationships = {
        str(n): Relationship("accounts.customer_id", "customers.customer_id", n)
        for n in (1, 2, 3)
    }
    result_df = dq_referential_integrity(
        spark, source_of(bank_accounts=[{}, {}]), relationships=relationships
    )
    outcomes = collect_sorted_rows(result_df, "check_name", "missing_keys", "passed")
    assert outcomes == [("1", 1, False), ("2", 1, True), ("3", 1, False)]


def test_custom_rule_is_violated_by_false_but_not_null(spark, source_of):
    source = source_of(payments=[{"reference": "ok"}, {"reference": "too long"}, {}])
    rule = Rule(
        "short_reference",
        "payment_instructions",
        col("reference"),
        length("reference") <= 2,
    )
    assert collect_sorted_rows(
        dq_constraint_violations(spark, source, rules=[rule])
    ) == [("short_reference", 2, "too long")]


def test_duplicate_keys_conflict_when_only_null_position_differs(spark, source_of):
    payments = [
        {"payment_id": 1, "reference": "R", column: "x"}
        for column in ("failure_reason", "resolution_status")
    ]
    duplicates_df = dq_duplicate_keys(spark, source_of(payments=payments * 2))
    assert collect_sorted_rows(duplicates_df) == [
        ("payment_reference", "R", 4, 2, True)
    ]


def test_unreadable_feed_fails_only_its_own_volume_check(spark, source_of):
    source = source_of(bank_customers=[{}], bank_accounts=[{}, {}])
    # Deliberately corrupted for the test.
    Path(source, "gl_entries.parquet").write_text("not parquet")
    bounds = {
        table: VolumeBound(table, 0, 100_000) for table in ("accounts", "ledger_lines")
    }
    assert collect_sorted_rows(dq_volume_bounds(spark, source, bounds=bounds)) == [
        ("accounts", 2, 0, 2, True),
        ("ledger_lines", None, 0, 2, False),
    ]


def test_table_summary_includes_empty_feeds_and_total(spark, source_of):
    counts = dict(
        collect_sorted_rows(
            table_summary(spark, source_of(payments=[{}, {}], gl_entries=[{}]))
        )
    )
    assert (counts["payments"], counts["aml_alerts"], counts["total"], len(counts)) == (
        2,
        0,
        3,
        17,
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_column_profile_matches_exact_statistics(request, spark, data):
    def format_value(value) -> str | None:
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M:%S}"
        return (
            None
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    source = request.getfixturevalue(data)
    connection = connect_duckdb(source)
    profile = dq_column_profile(spark, source).collect()
    assert len(profile) == 47
    for stats in profile:
        all_values = [
            value
            for (value,) in connection.table(stats.table_name)
            .select(stats.column_name)
            .fetchall()
        ]
        non_null_values = [value for value in all_values if value is not None]
        null_count = all_values.count(None)
        assert (stats.row_count, stats.null_count, stats.empty_count) == (
            len(all_values),
            null_count,
            non_null_values.count(""),
        )
        assert stats.null_pct == (
            pytest.approx(100 * null_count / len(all_values)) if all_values else None
        )
        assert stats.min_value == format_value(min(non_null_values, default=None))
        assert stats.max_value == format_value(max(non_null_values, default=None))
        assert stats.distinct_estimate == pytest.approx(
            len(set(non_null_values)), rel=0.05, abs=2
        )


def test_sample_data_passes_all_scenarios(spark, sample):
    assert collect_sorted_rows(
        scenario_suite_run(spark, sample).groupBy("status").count()
    ) == [("PASS", 24)]


def test_empty_feeds_fail_all_scenarios(spark, empty):
    assert collect_sorted_rows(
        scenario_suite_run(spark, empty).groupBy("status").count()
    ) == [("FAIL", 24)]


def test_one_penny_discrepancy_fails_affected_scenario(spark, sample, monkeypatch):
    original_job = suite.high_risk_exposure
    column_overrides = {"total_outstanding": col("total_outstanding") + 0.01}
    monkeypatch.setattr(
        suite,
        "high_risk_exposure",
        lambda *args: original_job(*args).withColumns(column_overrides),
    )
    result_df = scenario_suite_run(
        spark, sample, only=["high_risk_lending", "orphan_accounts"]
    )
    assert collect_sorted_rows(result_df, "scenario", "status") == [
        ("high_risk_lending", "FAIL"),
        ("orphan_accounts", "PASS"),
    ]


def test_missing_lineage_edge_fails_dependent_scenario(spark, source_of):
    report = "warehouse_reporting.liquidity"
    name = "liquidity_inputs"
    edges = [
        {"upstream": upstream, "downstream": report}
        for upstream in ("treasury.pool", "gl.books")
    ]
    for catalog_edges, outcome in (
        (edges, (2, [], "PASS")),
        (edges[:1], (1, ["gl.books"], "FAIL")),
    ):
        source = source_of(
            catalog_entries=[{"entry_type": "flow", "edges": catalog_edges}]
        )
        result_df = scenario_suite_run(
            spark,
            source,
            only=[name],
            expected={name: 2},
            must_mention={name: "gl.books"},
        )
        assert collect_sorted_rows(
            result_df, "measured", "missing_mentions", "status"
        ) == [outcome]


def test_seeded_defects_are_measured_exactly(spark, source_of):
    source = source_of(
        bank_customers=[{}],
        bank_accounts=[{}, *({"customer_id": 90 + i % 2} for i in range(15))],
        gl_entries=[
            {"debit_amount": 7},
            {"credit_amount": 7},
            {"batch_id": "B2", "debit_amount": 500},
        ],
    )
    result_df = scenario_suite_run(
        spark, source, only=["orphan_accounts", "ledger_imbalances"]
    )
    assert collect_sorted_rows(result_df, "measured", "expected", "status") == [
        (15, 15, "PASS"),
        (500, 500, "PASS"),
    ]


def test_allowed_value_violations_are_deduplicated_and_stored(
    spark, source_of, warehouse
):
    interaction = {"record_id": 5, "channel": "Webchat", "category": "enquiry"}
    payments = [
        {"payment_type": "bulk"},
        {"payment_type": "bulk", "status": "rejected"},
    ]
    result_df = dq_value_lists(
        spark,
        source_of(payments=payments, crm_records=[interaction, interaction]),
        warehouse,
    )
    assert result_df.count() == 12
    assert collect_sorted_rows(result_df.where(~col("passed"))) == [
        ("instruction.failure_reason", 1, 1, 0, False),
        ("interaction.channel", 1, 0, 1, False),
    ]
    violations = collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/dq_unlisted_values")
    )
    assert violations == [
        ("instruction.failure_reason", 2, None),
        ("interaction.channel", 5, "Webchat"),
    ]


def test_scenarios_fail_on_out_of_range_value_missing_text_or_error(spark, source_of):
    source = source_of(bank_accounts=[{"status": "dormant"}])
    read_accounts = partial(spark.read.parquet, f"{source}/bank_accounts.parquet")
    scenarios = [
        Scenario("a_passes", "", read_accounts, mentions=("dormant",)),
        Scenario("b_too_few", "", read_accounts, least=2),
        Scenario("c_lacks_text", "", read_accounts, mentions=("dormant", "frozen")),
        Scenario("d_cannot_run", "", read_accounts, measure=F.sum("no_such_column")),
    ]
    result_df = scenario_suite_run(spark, source, scenarios={"test": scenarios})
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "scenario", "measured", "missing_mentions", "status"
        )
    ] == [
        (1, [], "PASS"),
        (1, [], "FAIL"),
        (1, ["frozen"], "FAIL"),
        (None, [], "FAIL"),
    ]
