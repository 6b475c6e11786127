"""Conventions that several jobs must apply identically, so that their tables can be joined and compared."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    dayofmonth,
    greatest,
    lit,
    md5,
    month,
    regexp_replace,
    sha2,
    when,
    year,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from tallyhouse.sources.schemas import MONEY_TYPE

# Matches strings that PostgreSQL quotes in a row literal: empty, or containing whitespace or one of , ( ) " \
NEEDS_QUOTES_PATTERN = r'\A\z|[\s,()"\\]'


def record_hash(
    schema: StructType, columns: Sequence[str], algorithm: str = "md5"
) -> Column:
    """Return the md5 or sha256 hex digest of the columns serialized as a PostgreSQL row literal.

    This format, e.g. ``(7,"Ann Lee",,t)``, distinguishes nulls from empty strings, keeps field boundaries
    unambiguous, and makes hashes comparable with those computed in the source databases.
    """
    if algorithm not in ("md5", "sha256"):
        raise ValueError(f"the hash algorithm must be md5 or sha256, not {algorithm!r}")
    fields = []
    for name in columns:
        value = col(name)
        if isinstance(schema[name].dataType, BooleanType):
            serialized = when(value, "t").when(~value, "f")
        elif isinstance(schema[name].dataType, StringType):
            quoted = concat(lit('"'), regexp_replace(value, r'["\\]', "$0$0"), lit('"'))
            serialized = when(value.rlike(NEEDS_QUOTES_PATTERN), quoted).otherwise(
                value
            )
        else:
            serialized = value.cast("string")
        fields.append(coalesce(serialized, lit("")))
    row_literal = concat(lit("("), concat_ws(",", *fields), lit(")"))
    return md5(row_literal) if algorithm == "md5" else sha2(row_literal, 256)


def date_key(date_col: Column | str) -> Column:
    """Return the calendar dimension key: the date as a yyyyMMdd integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_key(date_col: Column | str) -> Column:
    """Return the partition key for large fact tables: the month as a yyyyMM integer."""
    return year(date_col) * 100 + month(date_col)


def build_turnover_aggregates(amount_col: str) -> list[Column]:
    """Build the ``paid_in`` and ``paid_out`` aggregates: total credits and total debits, both as absolute values."""
    signed_amount, zero = col(amount_col), lit(0)
    return [
        F.sum(greatest(signed_amount, zero)).cast(MONEY_TYPE).alias("paid_in"),
        F.sum(greatest(-signed_amount, zero)).cast(MONEY_TYPE).alias("paid_out"),
    ]


def score_band(score: Column) -> Column:
    """Return the band for a credit score, or null if the score is out of range."""
    return (
        when(score.between(0, 299), "very_poor")
        .when(score.between(300, 499), "poor")
        .when(score.between(500, 649), "fair")
        .when(score.between(650, 799), "good")
        .when(score.between(800, 999), "excellent")
    )


def map_city_to_region(city: Column) -> Column:
    """Map a city to its reporting region."""
    return (
        when(city == "London", "London")
        .when(city.isin("Manchester", "Liverpool"), "North West")
        .when(city.isin("Birmingham", "Coventry"), "West Midlands")
        .when(city.isin("Edinburgh", "Glasgow"), "Scotland")
        .when(city.isin("Cardiff", "Swansea"), "Wales")
        .when(city.isin("Bristol", "Bath"), "South West")
        .when(city.isin("Leeds", "Sheffield"), "Yorkshire and the Humber")
        .otherwise("Other")
    )
