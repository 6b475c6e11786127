import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tallyhouse.defaults import BATCH_DATE
from tallyhouse.expected_sql import expected_sql
from tallyhouse.plans import nightly
from tallyhouse.quality.checks import (
    VolumeBound,
    dq_warehouse_assertions,
    dq_warehouse_volumes,
)
from tallyhouse.warehouse.staging import staging_load
from tests.comparing import (
    IGNORED_COLUMNS,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.faults import stopped_before_commit

TABLES_WITH_REFERENCE_SQL = """
    dim_customer dim_account dim_geography fact_transactions fact_gl_entries bridge_customer_account
    rpt_customer_360 rpt_daily_pnl rpt_aml_summary rpt_product_performance rpt_liquidity_coverage
    rpt_regulatory_capital rpt_arrears_ageing""".split()


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory) -> str:
    warehouse_path = str(tmp_path_factory.mktemp("built"))
    nightly.warehouse_build(spark, awkward, warehouse_path)
    return warehouse_path


@pytest.mark.parametrize("table", TABLES_WITH_REFERENCE_SQL)
def test_stored_table_matches_reference_sql(spark, built, awkward, table):
    stored_df = spark.read.parquet(f"{built}/{table}")
    if table == "rpt_product_performance":
        stored_df = stored_df.select("report_month", *stored_df.columns[:-1])
    extra_columns = (
        ["report_date"] if table == "rpt_customer_360" else ["month_key", "entry_date"]
    )
    assert_matches_sql(
        stored_df,
        expected_sql(table),
        awkward,
        (*IGNORED_COLUMNS.get(table, ()), *extra_columns),
    )


def test_every_step_is_logged(spark, built):
    timed_steps_df = spark.read.parquet(f"{built}/load_log").where(col("seconds") > 0)
    assert collect_sorted_rows(timed_steps_df, "step", "outcome") == [
        (n, "finished") for n in (1, 2, 3, 4)
    ]


def test_rerun_overwrites_all_tables(spark, built, empty, warehouse):
    shutil.copytree(built, warehouse)
    expected = connect_duckdb(empty).sql(expected_sql("warehouse_build")).fetchall()
    assert collect_sorted_rows(
        nightly.warehouse_build(spark, empty, warehouse)
    ) == sorted(expected)


def test_schema_only_creates_empty_tables_with_matching_schemas(
    spark, built, warehouse
):
    counts = nightly.warehouse_build(
        spark, "no such folder", warehouse, schema_only=True
    ).collect()
    assert [row.row_count for row in counts] == [0] * 24
    for row in counts:
        empty_df, populated_df = (
            spark.read.parquet(f"{root}/{row.table_name}")
            for root in (warehouse, built)
        )
        assert dict(empty_df.dtypes) == dict(populated_df.dtypes)


def test_resume_reruns_only_failed_and_subsequent_steps(
    spark, awkward, built, warehouse
):
    with stopped_before_commit("fact_gl_entries"):
        nightly.warehouse_build(spark, awkward, warehouse, core_only=True)
    completed_steps = nightly.get_completed_steps(spark, warehouse, BATCH_DATE)
    assert {step: entry.run_no for step, entry in completed_steps.items()} == {
        1: 1,
        2: 1,
    }
    assert (
        Path(warehouse, "fact_transactions", "_SUCCESS").exists()
        and not Path(warehouse, "rpt_daily_pnl").exists()
    )
    staged_files = set(Path(warehouse, "stg_transactions").iterdir())

    with pytest.raises(ValueError, match="step 3 has not finished"):
        nightly.warehouse_resume(
            spark, awkward, warehouse, start_step=4, core_only=True
        )
    report = nightly.warehouse_resume(
        spark, awkward, warehouse, core_only=True
    ).collect()

    assert {(row.step, row.completed_by_run) for row in report} == {
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    }
    assert set(Path(warehouse, "stg_transactions").iterdir()) == staged_files
    assert len(report) == 9
    for row in report:
        resumed_df, baseline_df = (
            spark.read.parquet(f"{root}/{row.table_name}")
            for root in (warehouse, built)
        )
        assert collect_sorted_rows(resumed_df) == collect_sorted_rows(baseline_df)
    assert nightly.get_completed_steps(spark, warehouse, date(2025, 1, 2)) == {}


def test_unlogged_crash_invalidates_prior_completions_from_failed_step_onward(
    spark, awkward, built, warehouse
):
    def simulate_crash(*args):
        raise SystemExit

    shutil.copytree(built, warehouse)
    with pytest.raises(SystemExit):
        nightly.run_steps(
            spark,
            awkward,
            warehouse,
            BATCH_DATE,
            {**nightly.FULL_LOAD_STEPS, "facts": simulate_crash},
            3,
        )
    assert list(nightly.get_completed_steps(spark, warehouse, BATCH_DATE)) == [1, 2]


def test_warehouse_assertions_read_stored_tables(spark, awkward, built, warehouse):
    shutil.copytree(
        built, warehouse, ignore=shutil.ignore_patterns("fact_transactions")
    )
    fact_df = spark.read.parquet(f"{built}/fact_transactions")
    fact_df.withColumn("account_key", lit(None).cast("bigint")).write.parquet(
        f"{warehouse}/fact_transactions"
    )
    violations = dict(
        collect_sorted_rows(
            dq_warehouse_assertions(spark, awkward, warehouse),
            "check_name",
            "violations",
        )
    )
    assert (violations["fact_account_key"], violations["fact_customer_key"]) == (
        fact_df.count(),
        0,
    )


def test_marts_are_built_from_stored_fact_tables(spark, awkward, built, warehouse):
    shutil.copytree(
        built,
        warehouse,
        ignore=shutil.ignore_patterns("fact_transactions", "fact_gl_entries"),
    )
    for table, amount_column in (
        ("fact_transactions", "amount"),
        ("fact_gl_entries", "debit_amount"),
    ):
        modified_df = spark.read.parquet(f"{built}/{table}").withColumn(
            amount_column, lit(1).cast("decimal(15,2)")
        )
        modified_df.write.parquet(f"{warehouse}/{table}")
    nightly.warehouse_resume(spark, awkward, warehouse, start_step=4)
    for mart in (
        "rpt_customer_360",
        "rpt_product_performance",
        "rpt_liquidity_coverage",
        "rpt_daily_pnl",
    ):
        assert collect_sorted_rows(
            spark.read.parquet(f"{warehouse}/{mart}")
        ) != collect_sorted_rows(spark.read.parquet(f"{built}/{mart}"))


@pytest.mark.parametrize(
    ("year", "covered"),
    [(2019, (2018, 2026)), (2025, (2020, 2026)), (2027, (2020, 2028))],
)
def test_date_dimension_covers_batch_date(spark, awkward, built, year, covered):
    dim_date_df = nightly.dimension_step(spark, awkward, built, date(year, 1, 1))[
        "dim_date"
    ]
    assert dim_date_df.agg(F.min("year"), F.max("year")).first() == covered


def test_volume_checks_fail_only_for_oversized_missing_or_unreadable_tables(
    spark, source_of, warehouse
):
    for table, row_count in (("sound", 2), ("doubled", 4), ("fixed", 4)):
        spark.range(row_count).write.parquet(f"{warehouse}/{table}")
    # Deliberately corrupted for the test.
    Path(warehouse, "unreadable").write_text("not parquet")
    bounds = [
        VolumeBound(table, 49_000, 74_999)
        for table in ("sound", "doubled", "missing", "unreadable")
    ]
    bounds.append(VolumeBound("fixed", 4, 4, is_scaled=False))
    assert collect_sorted_rows(
        dq_warehouse_volumes(
            spark, source_of(bank_customers=[{}, {}]), warehouse, bounds=bounds
        )
    ) == [
        ("doubled", 4, 1, 2, False),
        ("fixed", 4, 4, 4, True),
        ("missing", None, 1, 2, False),
        ("sound", 2, 1, 2, True),
        ("unreadable", None, 1, 2, False),
    ]


def test_staging_rerun_overwrites_tables_and_applies_batch_metadata_overrides(
    spark, source_of, warehouse
):
    source = source_of(bank_transactions=[{}], gl_entries=[{}])
    staging_load(spark, source, warehouse)
    overrides = {"stg_gl_entries": (date(2024, 12, 20), datetime(2024, 12, 20, 5))}
    staged_df = staging_load(
        spark,
        source,
        warehouse,
        date(2025, 2, 1),
        algorithm="sha256",
        overrides=overrides,
    )
    assert collect_sorted_rows(
        staged_df.select("stg_table", "batch_id", length("record_hash"))
    ) == [
        ("stg_gl_entries", "BATCH-20241220-001", 64),
        ("stg_transactions", "BATCH-20250201-001", 64),
    ]
    for table, ingested_at in (
        ("stg_gl_entries", datetime(2024, 12, 20, 5)),
        ("stg_transactions", datetime(2025, 2, 1, 2)),
    ):
        assert collect_sorted_rows(
            spark.read.parquet(f"{warehouse}/{table}"), "_ingested_at"
        ) == [(ingested_at,)]
