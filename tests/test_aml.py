from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.compliance.customers import sanctions_name_screening
from tallyhouse.compliance.investigations import aml_transfer_networks
from tallyhouse.compliance.monitoring import (
    approx_active_customers,
    approx_amount_quantiles,
)
from tallyhouse.expected_sql import expected_sql
from tests.comparing import connect_duckdb, edit_distance, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_sanctions_screening_matches_brute_force(spark, awkward, warehouse):
    def normalize_name(name: str) -> str:
        return " ".join(filter(None, name.lower().split(" ")))

    extract_rows = spark.read.parquet(f"{awkward}/bank_customers.parquet").collect()
    reference_rows = spark.read.parquet(f"{awkward}/reference_data.parquet").collect()
    latest_date = max(row.extract_date for row in extract_rows)
    customers = [
        (row.customer_id, row.full_name)
        for row in extract_rows
        if row.extract_date == latest_date and row.is_active
    ]
    expected = []
    for code, watchlist_name in (
        (row.code, row.name)
        for row in reference_rows
        if row.ref_type == "watchlist" and row.is_active
    ):
        for customer_id, name in customers:
            pair = normalize_name(name), normalize_name(watchlist_name)
            distance = edit_distance(*pair)
            max_length = max(map(len, pair))
            if all(pair) and 10 * distance <= 3 * max_length:
                expected.append(
                    (
                        customer_id,
                        code,
                        distance,
                        pytest.approx(100 * (1 - distance / max_length)),
                    )
                )

    matches_df = sanctions_name_screening(spark, awkward, warehouse)
    assert expected and collect_sorted_rows(matches_df.drop("list_checked")) == sorted(
        expected
    )
    results = spark.read.parquet(f"{warehouse}/sanctions_screening").collect()
    cleared_ids = {row.customer_id for row in results if row.status == "clear"}
    assert cleared_ids == {row[0] for row in customers} - {row[0] for row in expected}


def test_shared_bank_details_link_accounts_only_after_incoming_payment(
    spark, source_of
):
    accounts = [
        {"account_number": account_number}
        for account_number in ("own", "shared", "shared", "idle", "idle", "payer")
    ]
    payments = [
        {
            "account_id": payer_id,
            "amount": -1000,
            "counterparty_account": account_number,
            "counterparty_sort_code": "000000",
        }
        for payer_id, account_number in ((1, "own"), (6, "shared"), (99, "idle"))
    ]
    networks_df = aml_transfer_networks(
        spark, source_of(bank_accounts=accounts, bank_transactions=payments)
    )
    assert collect_sorted_rows(
        networks_df, "account_id", "network_id", "network_size"
    ) == [(2, 2, 3), (3, 2, 3), (6, 2, 3)]


def test_approx_quantiles_are_within_rank_error(spark, source):
    amounts_by_group = {
        row[:2]: row[2]
        for row in connect_duckdb(source)
        .sql(expected_sql("sorted_monthly_amounts"))
        .fetchall()
    }
    estimates = approx_amount_quantiles(spark, source).collect()
    assert {row[:2] for row in estimates} == set(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        assert (row.txn_count, row.max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in amounts
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.001) * len(amounts) - 1
            )
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.001) * len(amounts) + 1
            )


def test_approx_active_customer_counts_are_within_five_percent(spark, source):
    exact_rows = sorted(
        connect_duckdb(source).sql(expected_sql("exact_active_customers")).fetchall()
    )
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact_rows
    ]
    assert collect_sorted_rows(approx_active_customers(spark, source)) == expected
