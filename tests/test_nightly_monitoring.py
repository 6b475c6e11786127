"""Incremental monitoring must raise exactly the alerts that a full-history run would raise on each night."""

from datetime import date, datetime, time, timedelta
from random import Random

import pytest

from tallyhouse.compliance.nightly_monitoring import (
    aml_nightly_monitoring,
    monitor_batch,
)
from tallyhouse.expected_sql import expected_sql
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.faults import stopped_before_commit

BATCH_TIMES = [
    datetime(2024, 12, 30, 2),
    datetime(2024, 12, 31, 2),
    datetime(2025, 1, 1, 2),
]
ALERT_COLUMNS = [
    "customer_id",
    "alert_type",
    "alert_day",
    "hit_count",
    "trigger_amount",
]


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_transaction(
    account_id: int, day_offset: int, amount: int, night: int = 0, hour: int = 12
) -> dict:
    event_times = {
        "txn_date": day(day_offset),
        "txn_timestamp": datetime.combine(day(day_offset), time(hour)),
    }
    return {
        "account_id": account_id,
        "amount": amount,
        "ingested_at": BATCH_TIMES[night],
        **event_times,
    }


def make_account_extract(night: int, account_owners: dict[int, int]) -> list[dict]:
    metadata = {
        "extract_date": BATCH_TIMES[night].date(),
        "ingested_at": BATCH_TIMES[night],
    }
    return [
        {"account_id": account_id, "customer_id": customer_id, **metadata}
        for account_id, customer_id in account_owners.items()
    ]


def test_detects_cross_batch_patterns_after_interrupted_commit(
    spark, source_of, warehouse
):
    transactions = [
        # Small payments reactivate a dormant account and lower the mean until the earlier amount exceeds 20x the mean.
        *[make_transaction(1, 0, 1000), *[make_transaction(1, 200, -1, night=1)] * 30],
        # Late-arriving credits on the first and last day of a seven-day window.
        *[
            make_transaction(2, 94, 9000),
            make_transaction(2, 95, 9000),
            make_transaction(2, 100, 9500, night=1),
        ],
        *[
            make_transaction(3, 100, 9000, night=1),
            make_transaction(3, 105, 9000),
            make_transaction(3, 106, 9000),
        ],
        # Exactly 72 hours from an existing credit to a new debit, and from a new credit to an existing debit.
        *[
            make_transaction(4, 97, 5000, hour=0),
            make_transaction(4, 100, -4500, night=1, hour=0),
        ],
        *[
            make_transaction(5, 100, 5000, night=1, hour=23),
            make_transaction(5, 103, -5000, hour=23),
        ],
        # A late-arriving row predating all others makes the former first day a reactivation if the gap is long enough.
        *[
            make_transaction(6, 90, 7),
            make_transaction(6, 90, -8, night=1),
            make_transaction(6, 0, 5, night=1),
        ],
        *[make_transaction(7, 89, 7), make_transaction(7, 0, 5, night=1)],
    ]
    source = source_of(
        bank_accounts=make_account_extract(0, {n: n for n in range(1, 8)}),
        bank_transactions=transactions,
    )
    assert monitor_batch(spark, source, warehouse, BATCH_TIMES[0].date()).isEmpty()
    with stopped_before_commit("change=00000001"):
        monitor_batch(spark, source, warehouse, BATCH_TIMES[1].date())
    assert collect_sorted_rows(
        monitor_batch(spark, source, warehouse, BATCH_TIMES[1].date()), *ALERT_COLUMNS
    ) == [
        (1, "dormant_reactivation", day(200), 1, 30),
        (1, "large_cash", day(0), 1, 1000),
        (2, "structuring", day(100), 1, 27_500),
        (3, "structuring", day(106), 1, 27_000),
        (4, "rapid_movement", day(100), 1, 5000),
        (5, "rapid_movement", day(103), 1, 5000),
        (6, "dormant_reactivation", day(90), 1, 15),
    ]
    with pytest.raises(ValueError, match="comes too late"):
        monitor_batch(spark, source, warehouse, BATCH_TIMES[0].date())


def test_rerun_after_partial_delivery_processes_each_row_once(
    spark, source_of, warehouse
):
    credits = [make_transaction(1, day_offset, 9000) for day_offset in range(3)]
    accounts = make_account_extract(0, {1: 1})
    assert monitor_batch(
        spark,
        source_of(bank_accounts=accounts, bank_transactions=credits[:2]),
        warehouse,
    ).isEmpty()
    alerts_df = monitor_batch(
        spark, source_of(bank_accounts=accounts, bank_transactions=credits), warehouse
    )
    assert collect_sorted_rows(alerts_df, *ALERT_COLUMNS) == [
        (1, "structuring", day(2), 1, 27_000)
    ]


def test_alerts_match_reference_sql_when_accounts_are_added_removed_or_reassigned(
    spark, source_of
):
    rng, transactions = Random(0), []
    for account_id in range(120):
        burst_start = rng.randrange(0, 300, 100)
        nights = rng.sample(range(3), rng.randint(1, 3))
        for amount in rng.choices(
            [9000, 9900, -9000, 5000, -4600, 12_000], k=rng.choice([0, 0, 6])
        ):
            transactions.append(
                make_transaction(
                    account_id,
                    burst_start + rng.randrange(8),
                    amount,
                    rng.choice(nights),
                )
            )
        for amount in rng.choices([1, -2, 700], [20, 20, 1], k=rng.choice([3, 40])):
            transactions.append(
                make_transaction(
                    account_id, rng.randrange(360), amount, rng.choice(nights)
                )
            )
    accounts = []
    for night in range(3):
        account_ids = rng.sample(range(120), 110)
        accounts += make_account_extract(
            night,
            {
                n: n // 2 if rng.random() < 0.8 else rng.randrange(60)
                for n in account_ids
            },
        )

    source = source_of(bank_accounts=accounts, bank_transactions=transactions)
    alerts_df = aml_nightly_monitoring(spark, source)
    assert_matches_sql(alerts_df, expected_sql("aml_nightly_monitoring"), source)
    assert len(set(collect_sorted_rows(alerts_df, "alert_type"))) == 4
