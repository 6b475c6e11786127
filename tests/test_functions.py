import hashlib
import hmac
from datetime import date, timedelta
from decimal import Decimal

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, lit

from tallyhouse.compliance.customers import hmac_sha256
from tallyhouse.finance.payments import fx_convert_payments
from tallyhouse.finance.regulatory import get_capital_dates
from tallyhouse.functions.conventions import record_hash
from tallyhouse.warehouse.dimensions import build_date_dimension, compute_easter_sunday
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("algorithm", ["md5", "sha256"])
def test_record_hash_distinguishes_null_from_empty_and_preserves_field_boundaries(
    spark, algorithm
):
    serialised_by_row = {
        (1, None, True, Decimal("12.5")): "(1,,t,12.50)",
        (2, "", False, None): '(2,"",f,)',
        (3, 'a,"b"\\', None, Decimal(0)): '(3,"a,""b""\\\\",,0.00)',
        (4, "é$0", True, Decimal(-1)): "(4,é$0,t,-1.00)",
    }
    df = spark.createDataFrame(
        list(serialised_by_row),
        "id int, text string, flag boolean, amount decimal(15,2)",
    )
    hashed_df = df.select("id", record_hash(df.schema, df.columns, algorithm))
    expected = [
        (row[0], hashlib.new(algorithm, text.encode()).hexdigest())
        for row, text in serialised_by_row.items()
    ]
    assert collect_sorted_rows(hashed_df) == expected


# Dummy keys, for testing only.
@pytest.mark.parametrize("key", [b"", b"test key", b"k" * 100])
def test_hmac_matches_standard_library(spark, key):
    digest = spark.range(1).select(hmac_sha256(lit("Zoë"), key)).first()[0]
    assert digest == hmac.new(key, "Zoë".encode(), "sha256").hexdigest()


def test_fx_conversion_rounds_once_and_half_away_from_zero(spark, source_of):
    cases = {
        "A": ("0.05", "10"),
        "B": ("-0.05", "10"),
        "C": ("4999.99", "999998.000001"),
        "D": ("1", "0"),
    }
    source = source_of(
        payments=[
            {"currency": code, "amount": amount} for code, (amount, _) in cases.items()
        ],
        reference_data=[
            {
                "ref_type": "currency",
                "code": code,
                "rates": [(date(2024, 1, 1), Decimal(rate))],
            }
            for code, (_, rate) in cases.items()
        ],
    )
    converted_rows = collect_sorted_rows(
        fx_convert_payments(spark, source), "payment_id", "gbp_amount"
    )
    assert converted_rows == [
        (1, Decimal("0.01")),
        (2, Decimal("-0.01")),
        (3, 0),
        (4, None),
    ]


def test_easter_sunday_matches_dateutil_over_three_centuries(spark):
    easter_df = spark.range(1900, 2200).select(
        compute_easter_sunday(col("id").cast("int"))
    )
    assert collect_sorted_rows(easter_df) == [
        (easter(year),) for year in range(1900, 2200)
    ]


def test_date_dimension_attributes_and_bank_holidays(spark):
    rows_by_date = {row.full_date: row for row in build_date_dimension(spark).collect()}
    assert sorted(rows_by_date) == [
        date(2020, 1, 1) + timedelta(days=offset) for offset in range(2557)
    ]
    for day, row in rows_by_date.items():
        assert (row.iso_week, row.day_of_week) == day.isocalendar()[1:]
        assert (
            f"{row.date_key} {row.day_name} {row.month_name} {row.month_short}"
            == f"{day:%Y%m%d %A %B %b}"
        )
    fiscal_year_end = rows_by_date[date(2024, 3, 31)]
    fiscal_year_start = rows_by_date[date(2024, 4, 1)]
    assert (
        fiscal_year_end.fiscal_year,
        fiscal_year_end.fiscal_quarter,
        fiscal_year_end.quarter_name,
    ) == (2023, 4, "Q1")
    assert (fiscal_year_start.fiscal_year, fiscal_year_start.fiscal_quarter) == (
        2024,
        1,
    )
    assert (
        fiscal_year_end.is_quarter_end
        and fiscal_year_end.is_weekend
        and not fiscal_year_end.is_year_end
    )

    def format_holidays(year: int) -> str:
        return " ".join(
            f"{day:%m%d}"
            for day in sorted(rows_by_date)
            if day.year == year and rows_by_date[day].is_bank_holiday
        )

    assert format_holidays(2021) == "0101 0402 0405 0503 0531 0830 1227 1228"
    assert format_holidays(2022) == "0103 0415 0418 0502 0602 0603 0829 0919 1226 1227"
    assert format_holidays(2024) == "0101 0329 0401 0506 0527 0826 1225 1226"
    assert format_holidays(2025) == "0101 0418 0421 0505 0526 0825 1225 1226"


def test_capital_dates_stop_at_the_report_date():
    assert get_capital_dates(date(2025, 2, 27))[::5] == [
        date(2024, 8, 28),
        date(2025, 1, 28),
    ]
    assert get_capital_dates(date(2025, 2, 28))[-1] == date(2025, 2, 28)
