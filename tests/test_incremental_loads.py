"""Tests for jobs that persist a table between runs: idempotency, failure recovery and incremental updates."""

from datetime import date, datetime

import pytest

from tallyhouse.compliance.investigations import aml_alert_upsert
from tallyhouse.compliance.monitoring import Thresholds, aml_monitoring_run
from tallyhouse.expected_sql import expected_sql
from tallyhouse.finance.ledger import gl_post_transactions, pnl_late_restatement
from tallyhouse.plans.questions import read_warehouse_table, resolve_table_paths
from tallyhouse.warehouse.dimensions import dim_product
from tallyhouse.warehouse.facts import fact_incremental_load
from tallyhouse.warehouse.history import (
    check_version_keys,
    check_no_overlapping_versions,
    dim_customer_scd2,
    fact_transactions_versioned,
    surrogate_key_assign,
)
from tallyhouse.warehouse.marts import rpt_product_performance
from tallyhouse.warehouse.staging import LEDGER_CUTOFFS, gl_incremental_extract
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.faults import stopped_before_commit

OCTOBER = date(2024, 10, 31)
NOVEMBER = date(2024, 11, 30)
DECEMBER = date(2024, 12, 31)


def test_ledger_extract_recovers_from_interruption_and_is_idempotent(
    spark, awkward, warehouse
):
    initial_files = gl_incremental_extract(
        spark, awkward, warehouse, LEDGER_CUTOFFS[:1]
    ).inputFiles()
    with stopped_before_commit("stg_gl_increments"):
        gl_incremental_extract(spark, awkward, warehouse)
    staged_df = gl_incremental_extract(
        spark, awkward, warehouse, [*LEDGER_CUTOFFS, LEDGER_CUTOFFS[-1]]
    )
    assert_matches_sql(staged_df, expected_sql("gl_incremental_extract"), awkward)
    assert set(initial_files) <= set(staged_df.inputFiles())


def test_fact_load_recovers_from_interruption_with_rows_in_suspense(
    spark, awkward, warehouse
):
    with stopped_before_commit(f"transaction_loads/load={NOVEMBER}"):
        fact_incremental_load(spark, awkward, warehouse)
    for _ in range(2):
        loaded_df = fact_incremental_load(spark, awkward, warehouse)
        assert_matches_sql(loaded_df, expected_sql("fact_incremental_load"), awkward)
    fact_rows = collect_sorted_rows(
        read_warehouse_table(spark, warehouse, "transaction_loads"), "txn_id"
    )
    suspense_rows = collect_sorted_rows(
        read_warehouse_table(spark, warehouse, "transaction_suspense"), "txn_id"
    )
    assert (
        fact_rows
        and suspense_rows
        and sorted(fact_rows + suspense_rows)
        == sorted(set(collect_sorted_rows(loaded_df, "txn_id")))
    )


def test_late_rows_older_than_watermark_are_loaded_by_next_run(
    spark, source_of, warehouse
):
    old_record = {"ingested_at": datetime(2024, 9, 1)}
    extracts = [{"account_id": 1, "extract_date": OCTOBER}]
    initial_source = source_of(
        gl_entries=[old_record], bank_transactions=[old_record], bank_accounts=extracts
    )
    extracts.append({"account_id": 1, "extract_date": NOVEMBER})
    full_source = source_of(
        gl_entries=[old_record] * 2,
        bank_transactions=[old_record] * 2,
        bank_accounts=extracts,
    )

    gl_incremental_extract(spark, initial_source, warehouse, LEDGER_CUTOFFS[:1])
    staged_rows = collect_sorted_rows(
        gl_incremental_extract(spark, full_source, warehouse),
        "entry_id",
        "load_batch_id",
    )
    assert staged_rows == [(1, "BATCH-20241001-001"), (2, "BATCH-20241101-001")]
    fact_incremental_load(spark, initial_source, warehouse)
    loaded_rows = collect_sorted_rows(
        fact_incremental_load(spark, full_source, warehouse), "txn_id", "load_date"
    )
    assert loaded_rows == [(1, OCTOBER), (2, NOVEMBER)]


def test_customer_scd2_applies_extracts_incrementally(spark, source_of, warehouse):
    def make_extract(extract_date: date, **ratings: str | None) -> list[dict]:
        return [
            {
                "customer_id": ord(name),
                "extract_date": extract_date,
                "risk_rating": rating,
                "email": f"{extract_date:%b}",
            }
            for name, rating in ratings.items()
        ]

    initial_records = make_extract(OCTOBER, a=None, b="low", c="low") + make_extract(
        NOVEMBER, a=None, b="low"
    )
    updated_source = source_of(
        bank_customers=initial_records
        + make_extract(DECEMBER, a=None, b="high", c="low")
    )
    initial_history = collect_sorted_rows(
        dim_customer_scd2(spark, source_of(bank_customers=initial_records), warehouse)
    )
    with stopped_before_commit("dim_customer_history"):
        dim_customer_scd2(spark, updated_source, warehouse)
    assert (
        collect_sorted_rows(
            spark.read.parquet(
                resolve_table_paths(spark, warehouse)["dim_customer_history"]
            )
        )
        == initial_history
    )

    for _ in range(2):
        history_df = dim_customer_scd2(spark, updated_source, warehouse)
        assert collect_sorted_rows(
            history_df,
            "customer_key",
            "customer_id",
            "version_no",
            "email",
            "effective_to",
        ) == [
            (1, ord("a"), 1, "Dec", None),
            (2, ord("b"), 1, "Nov", DECEMBER),
            (3, ord("c"), 1, "Oct", NOVEMBER),
            (4, ord("b"), 2, "Dec", None),
            (5, ord("c"), 2, "Dec", None),
        ]


@pytest.mark.parametrize("first_end", [None, DECEMBER])
def test_overlapping_versions_are_rejected(spark, first_end):
    versions = [(1, OCTOBER, first_end), (1, NOVEMBER, None)]
    with pytest.raises(ValueError, match="id 1 overlap"):
        check_no_overlapping_versions(
            spark.createDataFrame(
                versions, "id int, effective_from date, effective_to date"
            ),
            "id",
        )


def test_surrogate_keys_persist_across_extracts(spark, source_of, warehouse):
    for extract_date, account_ids in (
        (OCTOBER, [20, 30]),
        (NOVEMBER, [10, 30]),
        (DECEMBER, [5, 20]),
    ):
        source = source_of(
            bank_accounts=[
                {"account_id": account_id, "extract_date": extract_date}
                for account_id in account_ids
            ]
        )
        keys_df = surrogate_key_assign(spark, source, warehouse)
    assert collect_sorted_rows(keys_df, "surrogate_key", "natural_id") == [
        (1, 20),
        (2, 30),
        (3, 10),
        (4, 5),
    ]


def test_product_upsert_overwrites_attributes_and_preserves_keys(
    spark, source_of, warehouse
):
    initial_keys = collect_sorted_rows(
        dim_product(spark, source_of(reference_data=[{}, {}, {}]), warehouse),
        "product_id",
        "product_key",
    )
    updated_products = [
        {"ref_id": 1},
        {"ref_id": 2, "interest_rate": "0.5"},
        {"ref_id": 4},
    ]
    merged_df = dim_product(
        spark, source_of(reference_data=updated_products), warehouse
    )
    assert collect_sorted_rows(
        merged_df, "product_id", "interest_rate", "last_action"
    ) == [
        (1, None, "unchanged"),
        (2, 0.5, "updated"),
        (3, None, "unchanged"),
        (4, None, "inserted"),
    ]
    assert (
        collect_sorted_rows(merged_df, "product_id", "product_key")[:3] == initial_keys
    )


def test_interrupted_product_upsert_preserves_retired_products(
    spark, source_of, warehouse
):
    dim_product(spark, source_of(reference_data=[{"ref_id": 1}]), warehouse)
    updated_source = source_of(reference_data=[{"ref_id": 2}])
    with stopped_before_commit("dim_product"):
        dim_product(spark, updated_source, warehouse)
    assert collect_sorted_rows(
        dim_product(spark, updated_source, warehouse), "product_id"
    ) == [(1,), (2,)]


def test_version_keys_are_stable_and_transactions_use_point_in_time_join(
    spark, source_of, warehouse
):
    def load_fact_rows(*extract_dates: date) -> list[tuple]:
        source = source_of(
            reference_data=[{}],
            bank_customers=[
                {"customer_id": 1, "extract_date": day, "risk_rating": f"{day:%b}"}
                for day in extract_dates
            ],
            bank_accounts=[
                {
                    "account_id": account_id,
                    "extract_date": day,
                    "credit_limit": day.month if account_id == 1 else 0,
                }
                for account_id in (1, 2)
                for day in extract_dates
            ],
            bank_transactions=[
                {"account_id": account_id, "txn_date": day}
                for account_id, day in (
                    (1, date(2024, 11, 29)),
                    (1, NOVEMBER),
                    (2, NOVEMBER),
                    (1, date(2019, 1, 1)),
                )
            ],
        )
        fact_df = fact_transactions_versioned(spark, source, warehouse)
        return collect_sorted_rows(
            fact_df,
            "txn_id",
            "account_key",
            "account_version_no",
            "customer_key",
            "risk_rating",
        )

    unmatched_row = (4, None, None, None, None)
    assert load_fact_rows(OCTOBER) == [
        (1, 1, 1, 1, "Oct"),
        (2, 1, 1, 1, "Oct"),
        (3, 2, 1, 1, "Oct"),
        unmatched_row,
    ]
    expected = [
        (1, 1, 1, 1, "Oct"),
        (2, 3, 2, 2, "Nov"),
        (3, 2, 1, 2, "Nov"),
        unmatched_row,
    ]
    assert (
        load_fact_rows(OCTOBER, NOVEMBER)
        == load_fact_rows(OCTOBER, NOVEMBER)
        == expected
    )


@pytest.mark.parametrize(
    "versions", [[], [(1, OCTOBER, NOVEMBER)], [(1, OCTOBER, None)] * 2]
)
def test_key_without_exactly_one_valid_version_is_rejected(spark, versions):
    history_df = spark.createDataFrame(
        versions, "key int, effective_from date, effective_to date"
    )
    with pytest.raises(ValueError, match="key 1 does not find"):
        check_version_keys(
            spark.createDataFrame([(1, NOVEMBER)], "key int, txn_date date"),
            history_df,
            "key",
        )


def test_alert_upsert_ignores_stale_versions(spark, source_of, warehouse):
    newer_alert = {"status": "closed", "updated_at": datetime(2024, 12, 9)}
    aml_alert_upsert(spark, source_of(aml_alerts=[newer_alert]), warehouse, borders=[])
    current_df = aml_alert_upsert(
        spark, source_of(aml_alerts=[{"assigned_to": "desk"}]), warehouse, borders=[]
    )
    assert collect_sorted_rows(current_df, "status", "assigned_to") == [
        ("closed", None)
    ]


def test_interrupted_alert_upsert_leaves_previous_state_readable(
    spark, source_of, warehouse
):
    updated_source = source_of(
        aml_alerts=[{"status": "closed", "updated_at": datetime(2024, 12, 9)}]
    )
    aml_alert_upsert(spark, source_of(aml_alerts=[{}, {}]), warehouse, borders=[])
    with stopped_before_commit("alerts_current"):
        aml_alert_upsert(spark, updated_source, warehouse, borders=[])
    assert (
        collect_sorted_rows(
            read_warehouse_table(spark, warehouse, "alerts_current"), "status"
        )
        == [("open",)] * 2
    )
    assert collect_sorted_rows(
        aml_alert_upsert(spark, updated_source, warehouse, borders=[]), "status"
    ) == [("closed",), ("open",)]


def test_alert_date_change_does_not_create_duplicate(spark, source_of, warehouse):
    aml_alert_upsert(
        spark,
        source_of(aml_alerts=[{"alert_date": datetime(2024, 8, 1)}]),
        warehouse,
        borders=[],
    )
    updated_alert = {
        "alert_date": datetime(2024, 9, 1),
        "updated_at": datetime(2024, 12, 9),
    }
    current_df = aml_alert_upsert(
        spark, source_of(aml_alerts=[updated_alert]), warehouse, borders=[]
    )
    assert collect_sorted_rows(current_df, "alert_id", "alert_date") == [
        (1, datetime(2024, 9, 1))
    ]


def test_monitoring_adds_alerts_without_modifying_existing_ones(
    spark, source_of, warehouse
):
    transactions = [{"amount": 20_000}, {"amount": 3_000, "txn_date": OCTOBER}]
    source = source_of(bank_accounts=[{}], bank_transactions=transactions)
    aml_monitoring_run(spark, source).replace("open", "investigating").write.parquet(
        f"{warehouse}/monitoring_alerts"
    )
    alerts_df = aml_monitoring_run(
        spark, source, warehouse, Thresholds(reporting_amount=2_000)
    )
    assert collect_sorted_rows(alerts_df, "alert_id", "trigger_amount", "status") == [
        (1, 20_000, "investigating"),
        (2, 3_000, "open"),
    ]


def test_gl_posting_rerun_posts_only_new_transactions(spark, source_of, warehouse):
    transactions = [
        {"amount": -5},
        {"amount": 0},
        {"txn_type": "gift"},
        {"txn_type": "gift", "status": "failed"},
    ]
    gl_post_transactions(spark, source_of(bank_transactions=transactions), warehouse)
    journal_df = gl_post_transactions(
        spark, source_of(bank_transactions=[*transactions, {"amount": 7}]), warehouse
    )
    assert collect_sorted_rows(
        journal_df, "txn_id", "debit_amount", "credit_amount"
    ) == [(1, 0, 5), (1, 5, 0), (5, 0, 7), (5, 7, 0)]
    unposted_df = spark.read.parquet(f"{warehouse}/gl_unposted")
    assert collect_sorted_rows(unposted_df, "txn_id", "reason") == [
        (2, "zero_amount"),
        (3, "no_posting_rule"),
    ]


def test_restatement_rewrites_only_partitions_with_new_entries(
    spark, source_of, warehouse
):
    def run_restatement(entries: list[dict]) -> list[tuple]:
        chart_of_accounts = [
            {"ref_type": "gl_account", "code": "4000", "category": "expense"}
        ]
        result_df = pnl_late_restatement(
            spark,
            source_of(gl_entries=entries, reference_data=chart_of_accounts),
            warehouse,
        )
        return collect_sorted_rows(
            result_df, "report_date", "first_amount", "late_lines", "restated_amount"
        )

    def list_october_files() -> list[str]:
        return spark.read.parquet(
            f"{warehouse}/pnl_published/report_date={OCTOBER}"
        ).inputFiles()

    entries = [
        {
            "entry_date": OCTOBER,
            "debit_amount": 1,
            "ingested_at": datetime(2024, 11, 1, 4),
        },
        {
            "entry_date": NOVEMBER,
            "debit_amount": 20,
            "ingested_at": datetime(2024, 12, 1, 2),
        },
    ]
    assert run_restatement(entries) == []
    initial_files = list_october_files()
    entries.append(
        {
            "entry_date": NOVEMBER,
            "debit_amount": 300,
            "ingested_at": datetime(2024, 12, 5, 2),
        }
    )
    assert (
        run_restatement(entries) == run_restatement(entries) == [(NOVEMBER, 20, 1, 320)]
    )
    assert run_restatement(
        [*entries, {"entry_date": NOVEMBER, "credit_amount": 4}]
    ) == [(NOVEMBER, 20, 2, 316)]
    assert initial_files and list_october_files() == initial_files


def test_restatement_includes_entries_with_equal_or_older_ingestion_timestamp(
    spark, source_of, warehouse
):
    chart_of_accounts = [
        {"ref_type": "gl_account", "code": "4000", "category": "expense"}
    ]
    arrivals = [(100, 1), (10, 9), (5, 9), (1, 7)]
    entries = [
        {
            "entry_date": NOVEMBER,
            "debit_amount": amount,
            "ingested_at": datetime(2024, 12, day, 2),
        }
        for amount, day in arrivals
    ]
    for ingested_entries, expected in (
        (entries[:2], (100, 1, 110)),
        (entries, (100, 3, 116)),
    ):
        result_df = pnl_late_restatement(
            spark,
            source_of(gl_entries=ingested_entries, reference_data=chart_of_accounts),
            warehouse,
        )
        assert collect_sorted_rows(
            result_df, "first_amount", "late_lines", "restated_amount"
        ) == [expected]


def test_product_mart_overwrites_only_the_report_month(spark, source_of, warehouse):
    for as_of, balance in ((NOVEMBER, 1), (DECEMBER, 2), (DECEMBER, 3)):
        source = source_of(
            reference_data=[{}], bank_accounts=[{"opening_balance": balance}]
        )
        rpt_product_performance(spark, source, warehouse, as_of)
    stored_rows = collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/rpt_product_performance"),
        "report_month",
        "total_balance",
    )
    assert stored_rows == [(date(2024, 11, 1), 1), (date(2024, 12, 1), 3)]
