"""Streaming job tests. Each job call restarts the query and processes files that landed since the previous run."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.functions import col

from tallyhouse.plans.questions import read_warehouse_table
from tallyhouse.streaming.feeds import (
    alert_window_stream,
    dedup_transaction_stream,
    enrich_transaction_stream,
    interaction_session_stream,
    running_balance_stream,
    stage_ledger_stream,
)
from tests.comparing import collect_sorted_rows
from tests.faults import stopped_before_commit


def test_ledger_rows_are_staged_once_per_delivery(spark, landing, deliver, warehouse):
    assert stage_ledger_stream(spark, landing, warehouse).isEmpty()
    deliver("gl_entries", {"entry_id": 1}, {"entry_id": 1})
    stage_ledger_stream(spark, landing, warehouse)
    deliver("gl_entries", {"entry_id": 2})
    stage_ledger_stream(spark, landing, warehouse)
    # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
    for commit_file in Path(warehouse, "_checkpoints", "stg_gl_stream", "commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    for _ in range(2):
        assert collect_sorted_rows(
            stage_ledger_stream(spark, landing, warehouse), "entry_id"
        ) == [(1,), (1,), (2,)]


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, landing, deliver, warehouse
):
    def wait_for_batch(batch_no: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(
            warehouse, "_checkpoints", "stg_gl_stream", "commits", str(batch_no)
        ).exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            stage_ledger_stream,
            spark,
            landing,
            warehouse,
            trigger={"processingTime": "1 second"},
        )
        try:
            for i in range(2):
                deliver("gl_entries", {"entry_id": i})
                wait_for_batch(i)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(job_future.result(), "entry_id") == [(0,), (1,)]


def test_dedup_drops_duplicates_and_keeps_late_new_rows(
    spark, landing, deliver, warehouse
):
    old_timestamps = {
        "txn_timestamp": datetime(2020, 1, 1),
        "ingested_at": datetime(2020, 1, 2),
    }
    deliver(
        "bank_transactions",
        {"txn_id": 1, **old_timestamps},
        {"txn_id": 2},
        {"txn_id": 2},
    )
    dedup_transaction_stream(spark, landing, warehouse)
    deliver(
        "bank_transactions",
        {"txn_id": 1, **old_timestamps},
        {"txn_id": 3, **old_timestamps},
    )
    with stopped_before_commit("transactions_unique"):
        dedup_transaction_stream(spark, landing, warehouse)
    assert collect_sorted_rows(
        dedup_transaction_stream(spark, landing, warehouse), "txn_id"
    ) == [(1,), (2,), (3,)]


def test_enrichment_routes_rows_exactly_once_after_failure(
    spark, landing, deliver, source_of, warehouse
):
    accounts = [{}, {"product_id": 9, "customer_id": 9}, {"customer_id": 9}]
    source = source_of(bank_accounts=accounts, bank_customers=[{}], reference_data=[{}])
    deliver(
        "bank_transactions",
        *({"account_id": account_id} for account_id in (1, 2, 3, 4)),
    )
    with stopped_before_commit("transactions_enriched"):
        enrich_transaction_stream(spark, landing, source, warehouse)
    enrich_transaction_stream(spark, landing, source, warehouse)
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/transactions_enriched"), "account_id", "route"
    ) == [(1, "fact")]
    unmatched_rows = collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/transactions_unmatched"), "account_id", "route"
    )
    assert unmatched_rows == [(2, "no_product"), (3, "no_customer"), (4, "no_account")]


def test_running_balance_applies_amounts_exactly_once_after_failure(
    spark, landing, deliver, source_of, warehouse
):
    source = source_of(bank_accounts=[{"opening_balance": 1000}])
    duplicate_txn = {"txn_id": 1, "amount": 1}
    deliver(
        "bank_transactions",
        duplicate_txn,
        {"txn_id": 2, "amount": 500, "status": "failed"},
    )
    assert collect_sorted_rows(
        running_balance_stream(spark, landing, source, warehouse), "balance"
    ) == [(1001,)]
    deliver(
        "bank_transactions",
        duplicate_txn,
        {"txn_id": 3, "amount": 20},
        {"txn_id": 4, "account_id": 9},
    )
    with stopped_before_commit("balances_current"):
        running_balance_stream(spark, landing, source, warehouse)
    balances_df = running_balance_stream(spark, landing, source, warehouse)
    assert collect_sorted_rows(balances_df, "account_id", "txn_count", "balance") == [
        (1, 2, 1021),
        (9, 1, None),
    ]


def test_only_alerts_beyond_allowed_lateness_are_quarantined(
    spark, landing, deliver, warehouse
):
    def make_alert(alert_id: int, raised_at: datetime, **delay: int) -> dict:
        ingested_at = raised_at + timedelta(**delay)
        return {
            "alert_id": alert_id,
            "alert_date": raised_at,
            "updated_at": raised_at,
            "ingested_at": ingested_at,
        }

    july = datetime(2024, 7, 1)
    december = datetime(2024, 12, 1)
    deliver("aml_alerts", make_alert(1, december))
    deliver(
        "aml_alerts",
        make_alert(1, december),
        make_alert(2, july, hours=168),
        make_alert(3, july, hours=168, microseconds=1),
    )
    windows_df = alert_window_stream(spark, landing, warehouse, files_per_batch=1)
    daily_windows_df = windows_df.where(col("window_kind") == "day")
    assert collect_sorted_rows(daily_windows_df, "window_start", "alert_count") == [
        (july, 1),
        (december, 1),
    ]
    assert windows_df.where(col("window_kind") == "week").count() == 14
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/alerts_too_late"), "alert_id"
    ) == [(3,)]


def test_retried_batch_writes_only_affected_windows_without_double_counting(
    spark, landing, deliver, warehouse
):
    def make_alert(alert_id: int, day_offset: int) -> dict:
        raised_at = datetime(2024, 7, 1) + timedelta(days=day_offset)
        return {
            "alert_id": alert_id,
            "alert_date": raised_at,
            "updated_at": raised_at,
            "ingested_at": raised_at,
        }

    deliver("aml_alerts", *(make_alert(day, day) for day in range(100)))
    initial_rows = set(alert_window_stream(spark, landing, warehouse).collect())
    deliver("aml_alerts", make_alert(7, 7), make_alert(100, 50))
    with stopped_before_commit("alert_windows"):
        alert_window_stream(spark, landing, warehouse)
    windows_df = alert_window_stream(spark, landing, warehouse)

    # The new alert increments its daily window and the seven sliding weekly windows that contain that day.
    assert (
        sorted(row.alert_count for row in set(windows_df.collect()) - initial_rows)
        == [2] + [8] * 7
    )
    assert spark.read.parquet(f"{warehouse}/alert_windows/change=00000001").count() == 8
    assert windows_df.count() == len(initial_rows) == 206
    assert collect_sorted_rows(
        read_warehouse_table(spark, warehouse, "alert_windows")
    ) == collect_sorted_rows(windows_df)


def test_late_interaction_merges_sessions_across_month_boundary(
    spark, landing, deliver, warehouse
):
    def make_interaction(minutes: int, **overrides) -> dict:
        return {
            "record_id": minutes,
            "record_ts": datetime(2024, 11, 1) + timedelta(minutes=minutes),
            **overrides,
        }

    def run_session_stream() -> list[tuple]:
        sessions_df = interaction_session_stream(
            spark, landing, warehouse, files_per_batch=1
        )
        return collect_sorted_rows(
            sessions_df, "interaction_count", "unresolved_count", "avg_sentiment"
        )

    duplicate_row = make_interaction(40, resolved=True)
    deliver(
        "crm_records",
        make_interaction(-99_999),
        make_interaction(-20, sentiment_score="0.5"),
        duplicate_row,
    )
    assert len(run_session_stream()) == 3
    deliver("crm_records", {"record_type": "complaint"})
    deliver("crm_records", make_interaction(10, sentiment_score="1"), duplicate_row)
    assert run_session_stream() == [(1, 1, None), (3, 2, 0.75)]
