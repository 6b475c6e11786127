"""Tests for the side effects and invariants of jobs, beyond their returned results."""

import hmac
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.compliance.customers import MASKING_SECRET_CONF_KEY, mask_pii
from tallyhouse.compliance.monitoring import aml_structuring
from tallyhouse.finance.ledger import gl_hierarchy_rollup, gl_reversals
from tallyhouse.finance.regulatory import (
    regulatory_returns_extract,
    rpt_liquidity_coverage,
)
from tallyhouse.quality.checks import current_records
from tallyhouse.warehouse import facts
from tallyhouse.warehouse.dimensions import dim_account, dim_customer, dim_product
from tallyhouse.warehouse.marts import rpt_fiscal_activity
from tallyhouse.warehouse.staging import reference_data_load
from tests.comparing import get_physical_plan, collect_sorted_rows


def test_standalone_facts_use_dimension_surrogate_keys(spark, awkward):
    fact_df = facts.fact_transactions(spark, awkward)
    bridge_df = facts.bridge_customer_account(spark, awkward)
    for dim_job, key_columns, referencing_dfs in (
        (dim_customer, ("customer_key", "customer_id"), (fact_df, bridge_df)),
        (dim_account, ("account_key", "account_id"), (fact_df, bridge_df)),
        (dim_product, ("product_key", "product_code"), (fact_df,)),
    ):
        dim_keys = collect_sorted_rows(dim_job(spark, awkward), *key_columns)
        assert len(dict(dim_keys)) == len(dim_keys) and None not in dict(dim_keys)
        assert all(
            set(collect_sorted_rows(df, *key_columns)) <= set(dim_keys)
            for df in referencing_dfs
        )


def test_duplicate_account_code_does_not_fan_out_gl_entries(spark, source_of):
    gl_accounts = [
        {"ref_type": "gl_account", "code": "4000", "category": category}
        for category in ("expense", "revenue")
    ]
    source = source_of(reference_data=gl_accounts, gl_entries=[{"credit_amount": 5}])
    assert collect_sorted_rows(
        facts.fact_gl_entries(spark, source), "account_type", "net_amount"
    ) == [("revenue", -5)]
    assert collect_sorted_rows(
        gl_hierarchy_rollup(spark, source), "code", "closing_balance"
    ) == [("4000", -5)]


def test_reversals_are_reconciled_against_original_entries(spark, source_of):
    originals = [
        {"debit_amount": 5, "entry_date": date(2024, 11, 30)},
        {"debit_amount": 5},
        {"debit_amount": 5},
    ]
    reversals = [
        {"entry_id": entry_id, "reversal_of": original_id, "credit_amount": amount}
        for entry_id, original_id, amount in (
            (11, 1, 5),
            (11, 1, 5),
            (12, 2, 4),
            (13, 3, 5),
            (14, 3, 5),
            (15, 99, 5),
        )
    ]
    findings_df = gl_reversals(spark, source_of(gl_entries=originals + reversals))
    assert collect_sorted_rows(
        findings_df, "entry_id", "finding", "crosses_period"
    ) == [
        (11, "cancels", True),
        (12, "does_not_cancel", False),
        (13, "reversed_repeatedly", False),
        (14, "reversed_repeatedly", False),
        (15, "no_original", None),
    ]


def test_mismatched_load_totals_raise_error(spark):
    totals = [("source", 3, 30), ("accepted", 2, 20), ("rejected", 1, 9)]
    with pytest.raises(ValueError, match="amount"):
        facts.check_load_totals(
            spark.createDataFrame(totals, "side string, txn_count int, amount int")
        )


def test_reference_load_splits_code_tables_and_rejects_orphans_and_cycles(
    spark, source_of, warehouse
):
    parents = {
        "1": None,
        "11": "1",
        "111": "11",
        "lost": "nowhere",
        "under": "loop",
        "loop": "loop",
    }
    gl_accounts = [
        {"ref_type": "gl_account", "code": code, "parent_code": parent}
        for code, parent in parents.items()
    ]
    source = source_of(
        reference_data=[
            *gl_accounts,
            {"ref_type": "branch", "code": "B1", "city": "Leeds"},
        ]
    )
    reference_data_load(spark, source, warehouse)
    chart_df = spark.read.parquet(f"{warehouse}/chart_of_accounts")
    levels = collect_sorted_rows(
        chart_df, "account_code", "hierarchy_level", "is_posting_account"
    )
    assert levels == [("1", 0, False), ("11", 1, False), ("111", 2, True)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/rejected_codes"), "code"
    ) == [("loop",), ("lost",), ("under",)]
    branches_df = spark.read.parquet(f"{warehouse}/dim_branch").dropna(
        subset="branch_key"
    )
    assert collect_sorted_rows(branches_df, "branch_code", "region") == [
        ("B1", "Yorkshire and the Humber")
    ]


def test_liquidity_assumptions_are_configurable(spark, source_of):
    source = source_of(
        treasury_records=[{"asset_class": "level_2a_hqla", "market_value": 1000}],
        bank_accounts=[{"opening_balance": 4000}, {"opening_balance": -900}],
    )
    mart_df = rpt_liquidity_coverage(
        spark, source, haircuts={"level_2a_hqla": Decimal(25)}, run_off=Decimal("0.25")
    )
    assert collect_sorted_rows(
        mart_df, "total_hqla", "net_outflows", "lcr_ratio", "is_compliant"
    ) == [(750, 1000, 75, False)]


def test_regulatory_returns_report_values_as_of_period_end(spark, source_of):
    q3_date = date(2024, 8, 1)
    q4_date = date(2024, 11, 1)
    quarter_ends = [date(2024, 9, 30), date(2024, 12, 31)]
    source = source_of(
        reference_data=[
            {
                "ref_type": "gl_account",
                "code": "1",
                "category": "asset",
                "subcategory": "loans",
                "risk_weight": 85,
            },
            {"ref_type": "gl_account", "code": "3", "category": "equity"},
        ],
        gl_entries=[
            {"account_code": "1", "debit_amount": 1000, "entry_date": q3_date},
            {"account_code": "3", "credit_amount": 100, "entry_date": q3_date},
            {"account_code": "9", "debit_amount": 5, "entry_date": q4_date},
        ],
        risk_records=[
            {
                "record_type": "assessment",
                "overall_risk": "low",
                "record_date": q3_date,
            },
            {
                "record_type": "assessment",
                "overall_risk": "high",
                "record_date": q4_date,
            },
        ],
        treasury_records=[
            {
                "asset_class": "level_2b_hqla",
                "market_value": value,
                "record_date": record_date,
            }
            for value, record_date in ((40, q3_date), (60, q4_date))
        ],
    )
    returns_df = regulatory_returns_extract(spark, source)
    values_by_line = {}
    for *line_key, period_end, value in collect_sorted_rows(
        returns_df, "section", "line", "period_end", "value"
    ):
        values_by_line.setdefault(tuple(line_key), [None, None])[
            quarter_ends.index(period_end)
        ] = value
    assert (
        values_by_line["own_funds", "total_rwa"]
        == values_by_line["asset", "loans"]
        == [1000, 1000]
    )
    assert values_by_line["own_funds", "cet1_ratio"] == [10, 10]
    assert values_by_line["equity", "general"] == [100, 100]
    assert values_by_line["unclassified", "general"] == [None, 5]
    assert (
        values_by_line["customer_risk", "low"],
        values_by_line["customer_risk", "high"],
    ) == ([1, None], [None, 1])
    assert values_by_line["liquid_assets", "level_2b_hqla"] == [20, 30]


def test_fiscal_activity_assigns_quarters_for_any_year(spark, source_of):
    txn_dates = [
        date(2024, 12, 24),
        date(2024, 12, 24),
        date(2024, 12, 25),
        date(2025, 1, 4),
        date(2019, 1, 1),
    ]
    txn_dates.append(date(2027, 6, 5))
    mart_df = rpt_fiscal_activity(
        spark, source_of(bank_transactions=[{"txn_date": day} for day in txn_dates])
    )
    assert collect_sorted_rows(
        mart_df,
        "fiscal_year",
        "fiscal_quarter",
        "day_kind",
        "txn_count",
        "credit_total",
    ) == [
        (2018, 4, "bank_holiday", 1, 10),
        (2024, 3, "bank_holiday", 1, 10),
        (2024, 3, "working", 2, 20),
        (2024, 4, "weekend", 1, 10),
        (2027, 1, "weekend", 1, 10),
    ]


def test_masking_uses_secret_and_drops_columns_not_in_policy(
    spark, source_of, warehouse, configure
):
    # The name and secret are dummy test values.
    source = source_of(bank_customers=[{"full_name": "Ann Lee", "first_name": "Ann"}])
    configure({MASKING_SECRET_CONF_KEY: "test secret"})
    mask_pii(spark, source, warehouse, policy={"full_name": "token", "email": "token"})
    expected_token = hmac.new(b"test secret", b"Ann Lee", "sha256").hexdigest()
    assert collect_sorted_rows(spark.read.parquet(f"{warehouse}/customers_masked")) == [
        (expected_token, None)
    ]
    with pytest.raises(ValueError, match="unknown masking"):
        mask_pii(spark, source, policy={"full_name": "blur"})


def test_tokenization_requires_secret_and_is_deterministic(spark, source_of, configure):
    # The secrets are dummy test values.
    source = source_of(bank_customers=[{}])
    tokens, rerun_tokens, other_secret_tokens = (
        collect_sorted_rows(mask_pii(spark, source, secret=secret), "full_name")
        for secret in "aab"
    )
    assert tokens == rerun_tokens != other_secret_tokens
    configure({MASKING_SECRET_CONF_KEY: ""})
    with pytest.raises(ValueError, match="need a secret"):
        mask_pii(spark, source)


def test_duplicate_codes_are_retained_and_first_is_used_as_parent(spark, source_of):
    hierarchy = [("top", None), ("twin", "top"), ("twin", None), ("leaf", "twin")]
    cost_centres = [
        {"ref_type": "cost_centre", "code": code, "parent_code": parent}
        for code, parent in hierarchy
    ]
    loaded_df = reference_data_load(spark, source_of(reference_data=cost_centres))
    assert collect_sorted_rows(loaded_df, "ref_id", "hierarchy_level") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 2),
    ]


def test_dedup_uses_partial_aggregation_and_allows_column_pruning(spark, sample):
    plan = get_physical_plan(
        current_records(spark, sample, "transactions").select("amount")
    )
    assert plan.index("Exchange") < plan.index("partial_first(amount")
    assert "ReadSchema: struct<txn_id:bigint,amount:decimal(15,2)>" in plan


def test_rule_thresholds_are_pushed_down_to_scan(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(amount,9000.00)" in get_physical_plan(
        aml_structuring(spark, sample)
    )
