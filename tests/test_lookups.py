"""Check that lookups return the same results after a full rebuild and after nightly incremental loads."""

from datetime import date, datetime

import pytest

from tallyhouse.operators import clustering
from tallyhouse.plans import lookups
from tallyhouse.plans.incremental import load_batch
from tallyhouse.plans.nightly import warehouse_build
from tallyhouse.warehouse.facts import fact_daily_balances
from tests.comparing import collect_sorted_rows
from tests.feeds import write_feeds

FIRST_NIGHT = datetime(2024, 12, 20, 2)
SECOND_NIGHT = datetime(2024, 12, 21, 2)
NOVEMBER_29 = date(2024, 11, 29)
NOVEMBER_30 = date(2024, 11, 30)
DECEMBER_1 = date(2024, 12, 1)


@pytest.fixture(scope="module", params=["rebuilt", "nightly"])
def stored(request, spark, tmp_path_factory) -> str:
    """Build a warehouse and return its path.

    Customer 1 owns accounts 1 and 3. The second batch contains a late-arriving transaction and ledger entry,
    both dated in November.
    """
    base_dir = tmp_path_factory.mktemp(request.param)
    first_batch = {"ingested_at": FIRST_NIGHT}
    second_batch = {"ingested_at": SECOND_NIGHT}
    extract = {"extract_date": NOVEMBER_30, **first_batch}
    source = write_feeds(
        base_dir / "source",
        reference_data=[{}],
        bank_customers=[extract] * 2,
        bank_accounts=[
            {"customer_id": customer_id, "opening_balance": 100, **extract}
            for customer_id in (1, 2, 1)
        ],
        bank_transactions=[
            {
                "txn_id": 1,
                "account_id": 1,
                "txn_date": DECEMBER_1,
                "amount": 5,
                **first_batch,
            },
            {"txn_id": 2, "account_id": 2, "txn_date": DECEMBER_1, **first_batch},
            {
                "txn_id": 3,
                "account_id": 3,
                "txn_date": NOVEMBER_29,
                "status": "failed",
                **first_batch,
            },
            {
                "txn_id": 4,
                "account_id": 1,
                "txn_date": NOVEMBER_30,
                "amount": 20,
                **second_batch,
            },
        ],
        gl_entries=[
            {"entry_id": 1, "debit_amount": 7, **first_batch},
            {"entry_id": 2, "journal_id": "J2", "debit_amount": 9, **first_batch},
            {
                "entry_id": 3,
                "credit_amount": 7,
                "entry_date": NOVEMBER_30,
                **second_batch,
            },
        ],
    )
    target = str(base_dir / "warehouse")
    if request.param == "rebuilt":
        warehouse_build(spark, source, target, core_only=True)
        fact_daily_balances(spark, source, target)
    else:
        for batch_time in (FIRST_NIGHT, SECOND_NIGHT):
            load_batch(spark, source, target, batch_time.date())
    return target


def collect_txn_ids(transactions_df) -> list[int]:
    return [row.txn_id for row in transactions_df.collect()]


def test_account_transactions_are_in_chronological_order(spark, stored):
    assert collect_txn_ids(lookups.fetch_transactions(spark, stored, 1)) == [4, 1]
    assert collect_txn_ids(
        lookups.fetch_transactions(spark, stored, 1, first_day=DECEMBER_1)
    ) == [1]
    assert collect_txn_ids(lookups.fetch_transactions(spark, stored, 9)) == []


@pytest.mark.parametrize("max_filter_keys", [500, 1])
def test_customer_transactions_cover_all_accounts_regardless_of_filter_key_limit(
    spark, stored, monkeypatch, max_filter_keys
):
    monkeypatch.setattr(clustering, "MAX_FILTER_KEYS", max_filter_keys)
    assert collect_txn_ids(lookups.fetch_customer_transactions(spark, stored, 1)) == [
        3,
        4,
        1,
    ]
    assert collect_txn_ids(lookups.fetch_customer_transactions(spark, stored, 9)) == []


def test_balances_span_month_boundary_and_include_late_transaction(spark, stored):
    balances_df = lookups.fetch_balances(spark, stored, 1, NOVEMBER_29, DECEMBER_1)
    expected = [(NOVEMBER_29, 100), (NOVEMBER_30, 120), (DECEMBER_1, 125)]
    assert balances_df.select("balance_date", "ledger_balance").collect() == expected


def test_journal_lookup_returns_all_entries_across_months(spark, stored):
    assert collect_sorted_rows(
        lookups.fetch_journal(spark, stored, "J1"), "entry_id", "journal_balanced"
    ) == [(1, True), (3, True)]
    assert collect_sorted_rows(
        lookups.fetch_journal(spark, stored, "J2"), "entry_id", "journal_balanced"
    ) == [(2, False)]
