"""Test that the nightly incremental load matches a full rebuild after each batch."""

import shutil
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.expected_sql import expected_sql
from tallyhouse.plans.incremental import (
    MONTH_END_BATCHES,
    load_batch,
    mart_nightly_refresh,
    refresh_marts,
    run_batch,
)
from tallyhouse.plans.mart_releases import MARTS
from tallyhouse.plans.nightly import unused_folders
from tallyhouse.plans.questions import read_warehouse_table
from tallyhouse.plans.runs import FEED_KEY_COLUMNS, plan_next_run
from tallyhouse.plans.star_updates import HISTORY_FOLDERS
from tallyhouse.quality.observed import ROW_COUNT, ControlCheckError, compute_metrics
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tests.awkward_bank import EdgeCaseBankGenerator
from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.faults import losing_a_row, stopped_before_commit
from tests.feeds import write_feeds

FIRST_BATCH, SECOND_BATCH = MONTH_END_BATCHES
INCREMENTAL_BATCH_DATE = date(2024, 12, 12)
NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)

STAR_SCHEMA_TABLES = [
    "dim_customer",
    "dim_account",
    *HISTORY_FOLDERS,
    "fact_transactions",
    "fact_transaction_rejects",
]
STAR_SCHEMA_TABLES += ["fact_gl_entries", "fact_daily_balances"]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> dict[date, tuple]:
    """Map each batch date to the source data ingested so far, a post-load warehouse snapshot and the control totals.

    A third of the first batch's transactions, GL entries and alerts arrive late, after that batch has loaded. The next
    batch has no customer or account extract, so it must load them incrementally on top of the existing data.
    """
    feeds = EdgeCaseBankGenerator(seed=2).feeds()
    for index, row in enumerate(feeds["bank_customers"] + feeds["bank_accounts"]):
        ingest_date = row["extract_date"] + timedelta(days=1 if index % 9 else 20)
        ingest_date = (
            SECOND_BATCH
            if FIRST_BATCH < ingest_date <= INCREMENTAL_BATCH_DATE
            else ingest_date
        )
        row["ingested_at"] = datetime.combine(ingest_date, time(2))
    full_source = write_feeds(tmp_path_factory.mktemp("all"), **feeds)
    target = tmp_path_factory.mktemp("live")
    batches = {}

    def write_filtered_source(
        source: str, condition: str, feeds_to_filter: list[str]
    ) -> str:
        output_dir = tmp_path_factory.mktemp("part")
        conn = connect_duckdb(source)
        for feed in FEED_SCHEMAS:
            rows = conn.table(feed).filter(
                condition if feed in feeds_to_filter else "true"
            )
            rows.to_parquet(f"{output_dir}/{feed}.parquet")
        return str(output_dir)

    initial_source = write_filtered_source(
        full_source, "#1 % 3 <> 0", ["bank_transactions", "gl_entries", "aml_alerts"]
    )
    for batch_date, source in (
        (FIRST_BATCH, initial_source),
        (INCREMENTAL_BATCH_DATE, full_source),
        (SECOND_BATCH, full_source),
    ):
        assert plan_next_run(spark, source, str(target), batch_date).is_quiet == (
            batch_date == INCREMENTAL_BATCH_DATE
        )
        totals = run_batch(
            spark, source, str(target), batch_date, list(MARTS)
        ).collect()
        source_snapshot = write_filtered_source(
            source, f"ingested_at::DATE <= '{batch_date}'", list(FEED_KEY_COLUMNS)
        )
        warehouse_snapshot = shutil.copytree(
            target, tmp_path_factory.mktemp("copy"), dirs_exist_ok=True
        )
        batches[batch_date] = (source_snapshot, str(warehouse_snapshot), totals)
    return batches


@pytest.mark.parametrize("day", [FIRST_BATCH, INCREMENTAL_BATCH_DATE, SECOND_BATCH])
@pytest.mark.parametrize("table", [*STAR_SCHEMA_TABLES, *MARTS])
def test_each_table_matches_full_rebuild_from_ingested_rows(spark, loaded, table, day):
    source_snapshot, warehouse_snapshot, totals = loaded[day]
    actual_df = read_warehouse_table(
        spark, warehouse_snapshot, HISTORY_FOLDERS.get(table, table)
    )
    recorded_metrics = {
        row.measure: row.value for row in totals if row.table_name == table
    }
    assert (
        compute_metrics(actual_df, list(recorded_metrics.keys() - {ROW_COUNT}))
        == recorded_metrics
    )

    report_date = day - timedelta(days=1)
    lookback_start = date(2024, report_date.month - 3, min(report_date.day, 30))
    sql = (
        expected_sql(table)
        .replace("2024-12-31", str(report_date))
        .replace("2024-12-01", f"{report_date:%Y-%m}-01")
    )
    sql = f"SELECT COLUMNS(lambda name: name NOT IN ('account_key', 'customer_key')) FROM ({sql})"
    if table == "rpt_customer_360" and day != SECOND_BATCH:
        # Exclude age and tenure because the reference SQL computes them as of year end.
        sql = f"SELECT * EXCLUDE (age, tenure_months) FROM ({sql.replace('2024-09-30', str(lookback_start))})"
    if table == "rpt_regulatory_capital":
        sql += f" WHERE report_date <= '{report_date}'"
    if table in MARTS and MARTS[table].period:
        actual_df = actual_df.where(
            col(MARTS[table].period) >= report_date.replace(day=1)
        )
    assert_matches_sql(
        actual_df.select(connect_duckdb(source_snapshot).sql(sql).columns),
        sql,
        source_snapshot,
    )


def test_batch_preserves_surrogate_keys_and_prior_month_mart_rows(spark, loaded):
    def collect_month_end_snapshots(table: str, *columns: str) -> list[set]:
        return [
            set(
                collect_sorted_rows(
                    read_warehouse_table(spark, loaded[day][1], table), *columns
                )
            )
            for day in MONTH_END_BATCHES
        ]

    for table, entity in (
        ("dim_customer_history", "customer"),
        ("dim_account_history", "account"),
    ):
        snapshots = collect_month_end_snapshots(
            table, f"{entity}_id", "version_no", f"{entity}_key"
        )
        keys_before, keys_after = (
            {row[:2]: row[2] for row in rows} for rows in snapshots
        )
        assert keys_before and all(
            keys_after.get(version, key) == key for version, key in keys_before.items()
        )
        assert len(set(keys_after.values())) == len(keys_after)
    for november_rows, all_rows in (
        collect_month_end_snapshots("rpt_product_performance"),
        collect_month_end_snapshots("rpt_arrears_ageing"),
    ):
        assert (
            november_rows
            and november_rows
            == {row for row in all_rows if row[0] < DECEMBER}
            != all_rows
        )
    for dimension in ("account", "customer", "product"):
        fact_keys, dim_keys = (
            collect_month_end_snapshots(table, f"{dimension}_key")[1]
            for table in ("fact_daily_balances", f"dim_{dimension}")
        )
        assert fact_keys & dim_keys and fact_keys - dim_keys <= {(None,)}


def make_row(
    date_column: str, business_date: date, ingest_date: date, **values
) -> dict:
    return {
        date_column: business_date,
        "ingested_at": datetime.combine(ingest_date, time(2)),
        **values,
    }


@pytest.fixture
def bank_with(source_of):
    """Return a factory that writes the given feeds plus one product, customer and account for the first batch."""
    extract = [make_row("extract_date", date(2024, 11, 30), FIRST_BATCH)]
    return lambda **feeds: source_of(
        reference_data=[{}], bank_customers=extract, bank_accounts=extract, **feeds
    )


def test_incremental_load_preserves_unaffected_partitions_and_is_idempotent(
    spark, bank_with, warehouse
):
    july = date(2024, 7, 5)
    august = date(2024, 8, 5)
    next_batch_date = date(2024, 12, 2)
    source = bank_with(
        bank_transactions=[
            make_row("txn_date", july, july),
            make_row("txn_date", NOVEMBER, next_batch_date),
        ],
        gl_entries=[
            make_row("entry_date", july, july, journal_id="J0"),
            make_row("entry_date", august, august, debit_amount=5),
            make_row("entry_date", DECEMBER, next_batch_date, credit_amount=5),
        ],
    )
    load_batch(spark, source, warehouse, FIRST_BATCH)
    july_files = set(Path(warehouse).glob("fact_*/**/month_key=202407/*/part-*"))
    totals = collect_sorted_rows(load_batch(spark, source, warehouse, next_batch_date))
    assert (
        len(july_files) == 3
        and set(Path(warehouse).glob("fact_*/**/month_key=202407/*/part-*"))
        == july_files
    )
    all_files = set(Path(warehouse).rglob("*"))
    assert (
        len(totals) == 11
        and collect_sorted_rows(load_batch(spark, source, warehouse, next_batch_date))
        == totals
    )
    assert set(Path(warehouse).rglob("*")) == all_files

    staged_rows = collect_sorted_rows(
        read_warehouse_table(spark, warehouse, "stg_transaction_batches"),
        "txn_id",
        "run",
    )
    assert staged_rows == [(1, 20241201001), (2, 20241202001)]
    assert (
        collect_sorted_rows(
            read_warehouse_table(spark, warehouse, "fact_gl_entries"),
            "journal_balanced",
        )
        == [(True,)] * 3
    )
    assert collect_sorted_rows(
        read_warehouse_table(spark, warehouse, "dim_product"), "last_action"
    ) == [("inserted",)]
    balances_df = read_warehouse_table(spark, warehouse, "fact_daily_balances")
    assert collect_sorted_rows(balances_df.groupBy("ledger_balance").count()) == [
        (0, 4),
        (10, 119),
        (20, 31),
    ]
    with pytest.raises(ValueError, match="later batch"):
        load_batch(spark, source, warehouse, FIRST_BATCH)


def test_failed_loads_preserve_published_marts_and_retry_adds_no_duplicates(
    spark, bank_with, warehouse
):
    def read_mart_balances() -> list[tuple]:
        marts = ("rpt_customer_360", "rpt_product_performance")
        return [
            collect_sorted_rows(
                read_warehouse_table(spark, warehouse, mart), "total_balance"
            )
            for mart in marts
        ]

    payment = make_row("txn_date", NOVEMBER, FIRST_BATCH)
    assert (
        refresh_marts(
            spark, bank_with(bank_transactions=[payment]), warehouse, FIRST_BATCH
        ).count()
        == 22
    )
    full_source = bank_with(bank_transactions=[payment] * 3)
    with losing_a_row("rpt_arrears_ageing"), pytest.raises(
        ControlCheckError, match="row_count is 23.00, not 24.00"
    ):
        refresh_marts(spark, full_source, warehouse, FIRST_BATCH)
    with stopped_before_commit("load_totals"):
        load_batch(spark, full_source, warehouse, FIRST_BATCH)
    assert read_mart_balances() == [[(10,)], [(10,)]]

    refresh_marts(spark, full_source, warehouse, FIRST_BATCH)
    assert read_mart_balances() == [[(30,)], [(30,)]]
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/fact_transactions"), "txn_id"
    ) == [(1,), (2,), (3,)]
    unused_folders_df = unused_folders(spark, warehouse).where(
        col("table_name") == "rpt_daily_pnl"
    )
    assert [folder[-11:] for _, folder in collect_sorted_rows(unused_folders_df)] == [
        "20241201002",
        "20241201003",
    ]


def test_null_amount_fails_control_check(spark, bank_with, warehouse):
    source = bank_with(
        bank_transactions=[make_row("txn_date", NOVEMBER, FIRST_BATCH, amount=None)]
    )
    with pytest.raises(ControlCheckError, match="1 new rows of bank_transactions"):
        load_batch(spark, source, warehouse, FIRST_BATCH)


def test_empty_feeds_produce_marts_without_amounts(spark, empty):
    totals = mart_nightly_refresh(spark, empty).collect()
    assert len(totals) == 44 and sorted(
        total.value for total in totals if total.value
    ) == [5, 6, 24, 48]
