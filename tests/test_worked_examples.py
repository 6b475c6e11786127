"""Test reports against hand-calculated results on small datasets."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tallyhouse.compliance import investigations
from tallyhouse.compliance.customers import (
    consent_state,
    customer_residence_risk,
    customer_risk_assessment,
    review_schedule,
)
from tallyhouse.finance import ledger, payments, regulatory
from tallyhouse.warehouse import facts, history, marts, statements
from tests.comparing import connect_duckdb, collect_sorted_rows


def make_date(month: int, day: int) -> date:
    return date(2024, month, day)


def to_decimals(*amounts: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, amounts))


def test_customer_mart(spark, source_of):
    source = source_of(
        reference_data=[{"category": "savings"}, {"code": "P2", "category": "savings"}],
        bank_customers=[
            {"date_of_birth": date(1990, 12, 31), "onboarded_date": date(2023, 11, 30)},
            {},
        ],
        bank_accounts=[
            {"opening_balance": 100},
            {"product_id": 2, "status": "closed"},
            {"product_id": 9, "opening_balance": 7},
        ],
        bank_transactions=[
            {"amount": 1000, "txn_date": make_date(9, 29)},
            {"amount": -30, "txn_date": make_date(9, 30)},
            *[
                {
                    "txn_id": 3,
                    "amount": 4,
                    "account_id": 2,
                    "txn_date": make_date(12, 5),
                    "status": "failed",
                }
            ]
            * 2,
        ],
        aml_alerts=[
            {"alert_id": 1},
            {"alert_id": 1, "customer_id": 2, "updated_at": datetime(2024, 12, 9)},
        ],
        crm_records=[{"record_id": 1, "record_type": "complaint"}] * 2,
    )
    mart = marts.rpt_customer_360(spark, source)
    profile_cols = [
        "age",
        "tenure_months",
        "num_active_accounts",
        "num_products",
        "total_balance",
    ]
    assert collect_sorted_rows(mart, "customer_id", *profile_cols) == [
        (1, 34, 13, 1, 1, 1070),
        (2, None, 59, 0, 0, 0),
    ]
    activity_cols = [
        "txn_count_3m",
        "txn_total_credit_3m",
        "txn_total_debit_3m",
        "last_txn_date",
    ]
    assert collect_sorted_rows(
        mart,
        "customer_id",
        *activity_cols,
        "aml_alert_count",
        "complaint_count",
        "region",
    ) == [
        (1, 2, 4, 30, make_date(12, 5), 0, 1, "Unknown"),
        (2, 0, 0, 0, None, 1, 0, "Unknown"),
    ]


def test_arrears_mart(spark, source_of):
    statuses = ["default", "in_arrears", "in_arrears", "active"]
    source = source_of(
        reference_data=[{"category": "mortgage"}],
        bank_accounts=[
            {"status": status, "opening_balance": -110} for status in statuses
        ],
        bank_transactions=[
            {"account_id": 2, "txn_date": make_date(11, 30)},
            {"account_id": 3, "txn_date": make_date(12, 1)},
        ],
    )
    mart = marts.rpt_arrears_ageing(spark, source)
    columns = [
        "ageing_bucket",
        "account_count",
        "total_outstanding",
        "total_arrears_amount",
        "provision_amount",
    ]
    assert mart.count() == 24
    assert collect_sorted_rows(mart.where(col("account_count") > 0), *columns) == [
        ("1-30_days", 1, *to_decimals("100", "66.67", "20")),
        ("over_365_days", 1, *to_decimals("110", "73.33", "22")),
    ]


def test_capital_mart(spark, source_of):
    gl_accounts = [("1", "asset", 35), ("2", "asset", None), ("3", "equity", None)]
    source = source_of(
        reference_data=[
            {
                "ref_type": "gl_account",
                "code": code,
                "category": category,
                "risk_weight": weight,
            }
            for code, category, weight in gl_accounts
        ],
        gl_entries=[
            {
                "account_code": "1",
                "debit_amount": 1000,
                "entry_date": make_date(11, 28),
            },
            {"account_code": "2", "debit_amount": 500, "entry_date": make_date(11, 28)},
            {"account_code": "3", "credit_amount": 60, "entry_date": make_date(11, 28)},
            {"account_code": "3", "credit_amount": 10, "entry_date": make_date(11, 29)},
        ],
    )
    mart = regulatory.rpt_regulatory_capital(spark, source)
    ratio_cols = ["cet1_ratio", "total_capital_ratio", "leverage_ratio"]
    assert collect_sorted_rows(
        mart, "report_date", "total_rwa", *ratio_cols, "is_compliant"
    )[3:] == [
        (make_date(10, 28), 0, None, None, None, False),
        (make_date(11, 28), *to_decimals("1000", "6", "6.9", "4.2"), False),
        (make_date(12, 28), *to_decimals("1000", "7", "8.05", "4.9"), True),
    ]


def test_daily_balances(spark, source_of):
    account = {
        "opening_balance": 5,
        "overdraft_limit": 100,
        "opened_date": make_date(8, 30),
        "closed_date": make_date(9, 2),
    }
    txns = [
        {"txn_date": make_date(1, 1)},
        {"txn_date": make_date(9, 1), "amount": -40},
        {"txn_date": make_date(9, 2), "status": "pending"},
    ]
    fact = facts.fact_daily_balances(
        spark, source_of(bank_accounts=[account], bank_transactions=txns)
    )
    assert collect_sorted_rows(
        fact, "date_key", "ledger_balance", "available_balance"
    ) == [
        (20240830, 15, 115),
        (20240831, 15, 115),
        (20240901, -25, 75),
        (20240902, -25, 75),
    ]


def test_period_balances(spark, source_of):
    entries = [
        {"entry_date": make_date(7, 9), "debit_amount": 30},
        {"entry_date": make_date(7, 31), "credit_amount": 5},
    ]
    entries += [
        {"entry_id": 3, "entry_date": make_date(10, 1), "credit_amount": 40}
    ] * 2
    balances = ledger.gl_period_balances(spark, source_of(gl_entries=entries))
    columns = [
        "period_end_date",
        "opening_balance",
        "period_debits",
        "period_credits",
        "closing_balance",
    ]
    assert collect_sorted_rows(balances, *columns) == [
        (make_date(7, 31), 0, 30, 5, 25),
        (make_date(10, 31), 25, 0, 40, -15),
    ]


def test_interest_margin_overwrites_only_requested_months(spark, source_of, warehouse):
    """A 36.5% annual rate gives a daily accrual of 0.1%."""
    source = source_of(
        reference_data=[{"interest_rate": "0.365"}, {"code": "P2"}],
        bank_accounts=[
            {"opening_balance": -1000, "opened_date": make_date(11, 26)},
            {"product_id": 2, "opened_date": make_date(12, 31)},
            {"product_id": 9, "opening_balance": 50},
        ],
        bank_transactions=[{"amount": 1005, "txn_date": make_date(12, 11)}],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            marts.rpt_interest_margin(spark, source, warehouse)
        )
    ] == [
        (5, *to_decimals("166.67", "5", "0", "36.5")),
        (31, *to_decimals("325.97", "10", "0.11", "35.7415")),
        (1, 0, 0, 0, None),
    ]
    assert marts.rpt_interest_margin(
        spark, source_of(), warehouse, first_month=make_date(12, 1)
    ).isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse}/rpt_interest_margin"), "report_month"
    ) == [(make_date(11, 1),)]


def test_liquidity_outflows(spark, source_of):
    deal = {"record_type": "interbank", "record_date": make_date(11, 1)}
    source = source_of(
        bank_customers=[{}, {"customer_type": "business"}],
        bank_accounts=[
            {"opening_balance": "100.05", "overdraft_limit": 200},
            {
                "customer_id": 2,
                "opening_balance": 3000,
                "credit_limit": 1000,
                "opened_date": make_date(12, 2),
            },
            {
                "customer_id": 9,
                "opening_balance": 40,
                "credit_limit": 999,
                "status": "frozen",
            },
        ],
        bank_transactions=[{"amount": "-160.05", "txn_date": make_date(12, 2)}],
        treasury_records=[
            {**deal, "direction": "borrow", "principal_amount": 7000, "term_days": 31},
            {**deal, "direction": "lend", "principal_amount": 500, "term_days": 61},
        ],
    )
    mart = regulatory.rpt_liquidity_outflows(
        spark,
        source,
        first_day=make_date(12, 1),
        last_day=make_date(12, 2),
        other_rate=Decimal(1),
    )
    assert collect_sorted_rows(mart) == [
        (
            make_date(12, 1),
            *to_decimals("10.01", "7300", "10", "40", "7360.01", "0", "7360.01"),
        ),
        (make_date(12, 2), *to_decimals("0", "300", "57", "40", "397", "500", "-103")),
    ]


def test_outflows_reconcile_with_coverage_mart(spark, sample):
    without_facilities = regulatory.rpt_liquidity_outflows(
        spark, sample, facility_rate=Decimal(0)
    )
    daily_outflows = dict(
        collect_sorted_rows(without_facilities, "report_date", "total_outflows")
    )
    monthly_outflows = collect_sorted_rows(
        regulatory.rpt_liquidity_coverage(spark, sample),
        "report_date",
        "total_outflows",
    )
    assert monthly_outflows and all(
        abs(daily_outflows[day] - total) <= Decimal("0.02")
        for day, total in monthly_outflows
    )


def test_mandate_schedule(spark, source_of):
    month_end_mandate = {
        "frequency": "monthly",
        "start_date": make_date(8, 31),
        "amount": 25,
    }
    source = source_of(
        payment_mandates=[
            month_end_mandate,
            {
                **month_end_mandate,
                "status": "cancelled",
                "status_date": make_date(9, 30),
                "amount": None,
            },
            {"frequency": "annually", "start_date": date(2020, 2, 29), "amount": 1},
            {
                "frequency": "weekly",
                "start_date": make_date(12, 21),
                "end_date": make_date(12, 28),
                "amount": 1,
            },
            {"frequency": "daily", "amount": 1},
        ],
        mandate_collections=[
            {"collection_date": make_date(9, 3)},
            {"collection_date": make_date(10, 4)},
            {"collection_date": make_date(10, 31), "status": "unpaid"},
            {"collection_date": make_date(11, 30)},
        ],
    )
    assert [
        row[3:] for row in collect_sorted_rows(payments.mandate_schedule(spark, source))
    ] == [
        (date(2025, 1, 31), 4, [make_date(9, 30), make_date(10, 31)], 50),
        (None, 1, [make_date(8, 31)], None),
        (date(2025, 2, 28), 0, [], 0),
        (None, 2, [make_date(12, 21), make_date(12, 28)], 2),
        (None, 0, [], 0),
    ]


def test_settlement_status_respects_as_of_date(spark, source_of):
    source = source_of(
        payments=[
            {"settlement_date": make_date(12, 3)},
            {"settlement_date": make_date(12, 12)},
        ]
    )
    for as_of, expected in (
        (make_date(12, 5), (1, 0, 1)),
        (make_date(12, 11), (1, 1, 1)),
        (make_date(12, 12), (2, 0, 10)),
    ):
        report = payments.scheme_settlement(spark, source, as_of)
        assert collect_sorted_rows(
            report, "settled", "stuck", "max_days_to_settle"
        ) == [expected]


def test_maturity_ladder_excludes_defaulted_loans(spark, source_of):
    deals = [
        ("lend", 100, 1, "active"),
        ("lend", 900, 1, "defaulted"),
        ("borrow", 250, 7, None),
        ("lend", 5, 0, None),
    ]
    columns = ("direction", "principal_amount", "term_days", "status")
    rows = [
        {
            "record_type": "interbank",
            "record_date": make_date(12, 31),
            **dict(zip(columns, deal)),
        }
        for deal in deals
    ]
    ladder = regulatory.interbank_maturity_ladder(
        spark, source_of(treasury_records=rows)
    )
    assert collect_sorted_rows(ladder, "from_day", "net_inflow", "cumulative_gap") == [
        (1, 100, 100),
        (2, -250, -150),
    ]


def test_complaints_and_credit_applications(spark, source_of):
    complaint = {
        "record_type": "complaint",
        "record_ts": datetime(2024, 10, 1, 9),
        "compensation_amount": 20,
    }
    application = {
        "record_type": "application",
        "product_id": 1,
        "score_value": 650,
        "requested_amount": 100,
    }
    source = source_of(
        crm_records=[
            {**complaint, "resolution_date": day}
            for day in (make_date(11, 26), make_date(11, 28), date(2025, 1, 1))
        ],
        risk_records=[
            {**application, "status": status}
            for status in ("approved", *["declined"] * 3, "withdrawn")
        ],
    )
    assert [
        row[2:] for row in collect_sorted_rows(marts.rpt_complaints(spark, source))
    ] == [(3, 2, 2, 57, 40)]
    decisions = marts.rpt_credit_applications(spark, source)
    assert collect_sorted_rows(
        decisions, "score_band", "applications", "approved_amount", "approval_pct"
    ) == [("good", 5, 100, 25)]


def test_risk_assessments(spark, source_of):
    def make_screening(
        customer_id: int, status: str, day: int, list_checked: str = "A"
    ) -> dict:
        details = {
            "status": status,
            "record_date": make_date(12, day),
            "list_checked": list_checked,
        }
        return {"record_type": "screening", "customer_id": customer_id, **details}

    # The postcode is made up for the test.
    resident = {"nationality": "GB", "addresses": [{"postcode": "ZZ1 1ZZ"}]}
    source = source_of(
        reference_data=[{"category": "business_current"}],
        bank_customers=[
            resident,
            {"customer_type": "business"},
            resident,
            {**resident, "nationality": "XX"},
            {"is_active": False},
        ],
        bank_accounts=[{"customer_id": 2}, {"status": "closed"}],
        risk_records=[
            make_screening(1, "potential_match", 1),
            make_screening(1, "false_positive", 2),
            make_screening(3, "confirmed_match", 1),
            make_screening(3, "clear", 2, list_checked="B"),
            make_screening(4, "clear", 1),
            {"record_type": "assessment", "customer_id": 4, "adverse_media": True},
        ],
    )
    assessments = customer_risk_assessment(spark, source, high_risk_countries=["XX"])
    assert collect_sorted_rows(
        assessments,
        "customer_id",
        "risk_score",
        "overall_risk",
        "needs_edd",
        "findings",
    ) == [
        (1, 0, "low", False, []),
        (
            2,
            40,
            "high",
            True,
            [
                "business_customer",
                "no_known_address",
                "business_payments",
                "never_screened",
            ],
        ),
        (3, 100, "unacceptable", True, ["confirmed_sanctions_match"]),
        (
            4,
            70,
            "very_high",
            True,
            ["adverse_media", "foreign_national", "high_risk_country"],
        ),
    ]


def test_every_active_customer_is_assessed_once(spark, awkward):
    latest_extract_filter = (
        "extract_date = (SELECT max(extract_date) FROM bank_customers)"
    )
    active_customers = (
        connect_duckdb(awkward)
        .sql(
            f"SELECT customer_id FROM bank_customers WHERE is_active AND {latest_extract_filter}"
        )
        .fetchall()
    )
    assert collect_sorted_rows(
        customer_risk_assessment(spark, awkward).dropna(), "customer_id"
    ) == sorted(active_customers)


def test_high_risk_rating_requires_enhanced_due_diligence(spark, source_of):
    assessment = customer_risk_assessment(
        spark, source_of(bank_customers=[{"risk_rating": "high"}])
    ).first()
    assert assessment.needs_edd and "rated_high_risk" in assessment.findings


def test_large_exposure_starts_at_ten_percent_of_tier1_capital(spark, source_of):
    source = source_of(
        reference_data=[
            {},
            {"ref_type": "gl_account", "code": "3000", "category": "equity"},
        ],
        gl_entries=[
            {"account_code": "3000", "credit_amount": 1000},
            {
                "account_code": "3000",
                "credit_amount": 9000,
                "entry_date": make_date(12, 29),
            },
        ],
        bank_customers=[{}, {}, {"is_active": False}],
        bank_accounts=[
            {"opening_balance": 500, "overdraft_limit": 5},
            {"opening_balance": -20, "credit_limit": 100},
            {"customer_id": 2, "opening_balance": "-104.99", "overdraft_limit": 50},
            {"customer_id": 2, "status": "frozen", "credit_limit": 70},
            {"customer_id": 2, "product_id": 9, "opening_balance": -1},
        ],
        bank_transactions=[{"txn_id": 1, "account_id": 2, "amount": -10}] * 2,
    )
    assert collect_sorted_rows(regulatory.rpt_customer_exposure(spark, source)) == [
        (1, 500, 30, 75, 105, 10.0, True),
        (2, 0, Decimal("104.99"), 0, Decimal("104.99"), 10499 / 1050, False),
        (3, 0, 0, 0, 0, 0.0, False),
    ]


def test_statements_carry_balances_forward_across_missing_months(
    spark, source_of, warehouse, many_slices
):
    source = source_of(
        bank_accounts=[
            {
                "opening_balance": 100,
                "opened_date": make_date(7, 31),
                "closed_date": make_date(8, 1),
            }
        ],
        bank_transactions=[
            {"txn_date": make_date(6, 30), "amount": 1},
            {"txn_date": make_date(7, 9), "amount": 500},
            *[
                {
                    "txn_id": 3,
                    "txn_date": make_date(7, 9),
                    "amount": -150,
                    "txn_timestamp": datetime(2024, 7, 9),
                }
            ]
            * 2,
            {"txn_date": make_date(11, 5), "amount": 0},
            {"txn_date": make_date(12, 5), "status": "failed"},
            {"account_id": 2},
        ],
    )
    statements.account_statements(spark, source, warehouse)
    assert collect_sorted_rows(
        statements.account_statements(spark, source, warehouse).drop(
            "account_id", "customer_id"
        )
    ) == [
        (make_date(7, 1), 101, 2, 500, 150, 451, -49),
        (make_date(8, 1), 451, 0, 0, 0, 451, 451),
        (make_date(11, 1), 451, 1, 0, 0, 451, 451),
    ]
    july_statement = statements.fetch_statement(
        spark, warehouse, 1, make_date(7, 1), make_date(7, 31)
    )
    assert july_statement.select("txn_id", "balance").collect() == [(3, -49), (2, 451)]
    assert spark.read.parquet(f"{warehouse}/statement_lines").count() == 3


def test_assessment_uses_highest_risk_valid_residence(spark, source_of):
    source = source_of(
        bank_customers=[{}, {}],
        countries=[
            {"risk_level": "low"},
            {"country_code": "XB", "risk_level": "high"},
            {"country_code": "XC"},
        ],
        customer_residences=[
            *[
                {},
                {},
                {"country_id": None},
                {"country_id": 3},
                {"country_id": 2, "valid_to": make_date(12, 31)},
            ],
            {"customer_id": 2, "country_id": 2, "valid_from": make_date(12, 31)},
            {"customer_id": 3, "valid_from": date(2025, 1, 1)},
        ],
    )
    assert collect_sorted_rows(customer_residence_risk(spark, source)) == [
        (1, 2, "unrated", "XC"),
        (2, 1, "high", "XB"),
    ]
    assert collect_sorted_rows(
        customer_risk_assessment(spark, source), "customer_id", "geography_score"
    ) == [(1, 20), (2, 50)]


def test_trial_balance_subtotals_include_unknown_accounts(spark, source_of):
    entries = [
        *[{"entry_id": 1, "credit_amount": 7}] * 2,
        {"account_code": "9", "debit_amount": 5},
    ]
    gl_accounts = [{"ref_type": "gl_account", "code": "4000", "category": "revenue"}]
    source = source_of(reference_data=gl_accounts, gl_entries=entries)
    assert collect_sorted_rows(ledger.gl_trial_balance(spark, source)) == [
        ("detail", make_date(12, 31), "revenue", 1, 0, 7, -7),
        ("detail", make_date(12, 31), "unknown", 1, 5, 0, 5),
        ("period", make_date(12, 31), None, 2, 5, 7, -2),
        ("total", None, None, 2, 5, 7, -2),
    ]


def test_reconciliation_detects_each_break_type_with_one_penny_tolerance(
    spark, source_of
):
    posted_amounts = {"penny": "9.99", "two_pence": "9.98", "stray": "3"}
    source = source_of(
        payments=[
            {"reference": reference}
            for reference in ("penny", "two_pence", "unposted", None)
        ],
        gl_entries=[
            {"source_system": "payments", "source_reference": k, "debit_amount": v}
            for k, v in posted_amounts.items()
        ],
    )
    assert collect_sorted_rows(
        payments.payment_ledger_reconciliation(spark, source),
        "reference",
        "break_type",
        "difference",
    ) == [
        ("stray", "no_payment", -3),
        ("two_pence", "amount_differs", Decimal("0.02")),
        ("unposted", "not_posted", 10),
    ]


def test_payment_failure_rate_counts_only_instructions(spark, source_of):
    rejected_payments = [
        {"status": "rejected"},
        {"status": "rejected", "resolution_status": "retried"},
    ]
    source = source_of(
        payments=[
            *rejected_payments,
            {},
            {},
            {},
            {"record_type": "receipt", "status": "rejected"},
        ]
    )
    assert collect_sorted_rows(payments.failed_payments(spark, source)) == [
        (1, "GBP", "unknown", None, 2, 20, 1, 40.0)
    ]


def test_interest_accrues_from_settlement_to_maturity_or_as_of_date(spark, source_of):
    deal = {
        "record_type": "interbank",
        "principal_amount": 36_500,
        "interest_rate": "0.05",
    }
    source = source_of(
        treasury_records=[{**deal, "term_days": days} for days in (1, 7, 90, None)]
    )
    accruals = collect_sorted_rows(
        regulatory.interbank_accrual(spark, source),
        "record_id",
        "accrued_days",
        "accrued_interest",
    )
    assert accruals == [(1, 0, 0), (2, 5, 25), (3, 27, 135), (4, None, None)]


def test_filings_are_on_time_through_end_of_deadline_day(spark, source_of):
    submission_times = [datetime(2024, 12, 30, 23, 59), datetime(2024, 12, 31), None]
    filings = [
        {
            "record_type": "filing",
            "submission_deadline": make_date(12, 30),
            "actual_submission": ts,
        }
        for ts in submission_times
    ]
    source = source_of(
        treasury_records=[
            *filings,
            {"record_type": "filing", "submission_deadline": make_date(12, 31)},
        ]
    )
    assert collect_sorted_rows(regulatory.filing_timeliness(spark, source)) == [
        (None, None, 4, 1, 1, 1, 1, 1, 100 / 3)
    ]


def test_change_detection_compares_only_tracked_columns(spark, source_of):
    previous_snapshot = [
        {"customer_id": customer_id, "extract_date": make_date(11, 30)}
        for customer_id in (1, 2, 3)
    ]
    current_snapshot = [
        {"customer_id": 1, "email": "new"},
        {"customer_id": 2, "risk_rating": ""},
        {"customer_id": 4},
    ]
    changes = history.customer_change_detect(
        spark, source_of(bank_customers=previous_snapshot + current_snapshot)
    )
    expected = [
        (1, "unchanged", []),
        (2, "changed", ["risk_rating"]),
        (3, "deleted", []),
        (4, "new", []),
    ]
    assert (
        collect_sorted_rows(changes, "customer_id", "change_type", "changed_columns")
        == expected
    )


def test_withdrawn_consent_does_not_fall_back_to_older_grant(spark, source_of):
    grant = {"record_type": "consent", "is_consented": True}
    records = [
        {**grant, "consent_type": "profiling"},
        {**grant, "consent_type": "profiling", "withdrawal_date": datetime(2025, 1, 1)},
        {**grant, "consent_type": "analytics", "withdrawal_date": datetime(2025, 1, 2)},
        {**grant, "consent_type": "sms_marketing", "record_ts": datetime(2025, 1, 1)},
    ]
    state = consent_state(spark, source_of(crm_records=records))
    assert collect_sorted_rows(state, "profiling", "analytics", "sms_marketing") == [
        (False, True, False)
    ]


def test_enhanced_review_is_overdue_after_180_days(spark, source_of):
    assessments = [
        (1, make_date(7, 3), "high"),
        (2, make_date(7, 4), "very_high"),
        (3, make_date(7, 3), None),
    ]
    columns = ("record_type", "customer_id", "record_date", "overall_risk")
    records = [dict(zip(columns, ("assessment", *values))) for values in assessments]
    schedule = review_schedule(
        spark, source_of(bank_customers=[{}] * 4, risk_records=records)
    )
    states = [
        state
        for _, state in collect_sorted_rows(schedule, "customer_id", "review_state")
    ]
    assert states == ["overdue", "current", "current", "never_assessed"]


def test_alerts_link_to_cases_and_transactions_within_date_window(spark, source_of):
    alert_times = [datetime(2024, 11, day, 23) for day in (1, 2, 3)]
    source = source_of(
        aml_alerts=[{"alert_date": ts, "trigger_amount": ts.day} for ts in alert_times],
        risk_records=[
            {"record_type": "aml_case"},
            {"record_type": "aml_case", "customer_id": 2},
        ],
        bank_accounts=[{}],
        bank_transactions=[
            {"txn_date": txn_date, "amount": -txn_date.day}
            for txn_date in (make_date(10, 28), make_date(10, 29), make_date(11, 2))
        ],
    )
    cases = investigations.aml_case_alert_link(spark, source)
    assert collect_sorted_rows(
        cases, "case_id", "linked_alerts", "total_suspicious_amount"
    ) == [(1, [2, 3], 5), (2, [], 0)]
    assert collect_sorted_rows(
        investigations.aml_suspicious_amounts(spark, source)
    ) == [(make_date(11, 1), 1, 3, 2, 31)]
