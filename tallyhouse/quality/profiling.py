"""Data profiling for the raw feeds: row counts, freshness, column statistics, duplicate keys and zero amounts."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField, TimestampNTZType

from tallyhouse.defaults import RUN_TIME
from tallyhouse.sources import schemas

SINGLE_TYPE_FEEDS = (
    "bank_customers",
    "bank_accounts",
    "bank_transactions",
    "gl_entries",
    "aml_alerts",
    "payments",
)
# These feeds contain several source tables. One can go stale while the others keep the feed looking fresh.
MULTI_TYPE_FEEDS = ("risk_records", "crm_records", "treasury_records")
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

PROFILED_FEEDS = ("bank_transactions", "gl_entries", "payments")
# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14
# Each Parquet column is read once regardless of batching, and generated code for a few columns runs about 2x faster.
COLUMNS_PER_SCAN = 4


def table_summary(
    spark: SparkSession, source: str, feeds: Sequence[str] = tuple(schemas.FEED_SCHEMAS)
) -> DataFrame:
    """Return the row count of each raw feed, plus a grand total row. No column data is read."""
    counts = [
        spark.read.schema(schemas.FEED_SCHEMAS[feed])
        .parquet(f"{source}/{feed}.parquet")
        .agg(lit(feed).alias("table_name"), count("*").alias("row_count"))
        for feed in feeds
    ]
    return (
        reduce(DataFrame.unionByName, counts)
        .rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna({"table_name": "total"})
    )


def dq_stale_datasets(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List feeds and catalog datasets whose last refresh is over a day old, over a week old, or unknown."""
    catalog = spark.read.schema(schemas.CATALOG_SCHEMA).parquet(
        f"{source}/catalog_entries.parquet"
    )
    datasets = catalog.where(col("entry_type") == "dataset").select(
        lit("catalog").alias("origin"),
        "name",
        col("last_modified").alias("last_refresh"),
    )
    last_refresh = F.max("ingested_at").alias("last_refresh")
    for feed in (*SINGLE_TYPE_FEEDS, *MULTI_TYPE_FEEDS):
        df = spark.read.schema(schemas.FEED_SCHEMAS[feed]).parquet(
            f"{source}/{feed}.parquet"
        )
        if feed in MULTI_TYPE_FEEDS:
            refresh_times = df.groupBy(
                concat(lit(f"{feed}."), "record_type").alias("name")
            ).agg(last_refresh)
        else:
            refresh_times = df.agg(lit(feed).alias("name"), last_refresh)
        datasets = datasets.unionByName(refresh_times.withColumn("origin", lit("feed")))

    age = lit(run_time.isoformat()).cast("timestamp_ntz") - col("last_refresh")
    staleness = (
        when(col("age_hours").isNull(), "unknown")
        .when(col("age_hours") > HOURS_PER_WEEK, "over_7_days")
        .when(col("age_hours") > HOURS_PER_DAY, "over_24_hours")
    )
    return (
        datasets.withColumn(
            "age_hours", age.cast("decimal(18,6)").cast("double") / 3600
        )
        .withColumn("staleness", staleness)
        .where(col("staleness").isNotNull())
    )


def build_column_profile(field: StructField) -> Column:
    """Build an aggregate that returns one column's statistics as a struct. Only the distinct count is approximate."""
    column = col(field.name)
    null_count = count("*") - count(column)
    is_empty = column == "" if isinstance(field.dataType, StringType) else lit(False)
    min_value = F.min(column).cast("string")
    max_value = F.max(column).cast("string")
    if isinstance(field.dataType, TimestampNTZType):
        min_value = substring_index(min_value, ".", 1)
        max_value = substring_index(max_value, ".", 1)
    # hll_sketch_agg supports only a few input types, so hash the values first.
    sketch = hll_sketch_agg(
        when(column.isNotNull(), xxhash64(column)), SKETCH_PRECISION
    )
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        null_count.alias("null_count"),
        count_if(is_empty).alias("empty_count"),
        try_divide(null_count * 100.0, count("*")).alias("null_pct"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )


def dq_column_profile(
    spark: SparkSession, source: str, feeds: Sequence[str] = PROFILED_FEEDS
) -> DataFrame:
    """Profile each non-nested column: nulls, empty strings, min/max and distinct count. No input rows are shuffled."""
    profiles = []
    for feed in feeds:
        df = spark.read.schema(schemas.FEED_SCHEMAS[feed]).parquet(
            f"{source}/{feed}.parquet"
        )
        profile_exprs = [
            build_column_profile(field)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        for start in range(0, len(profile_exprs), COLUMNS_PER_SCAN):
            columns = array(*profile_exprs[start : start + COLUMNS_PER_SCAN])
            profiles.append(
                df.agg(lit(feed).alias("table_name"), columns.alias("columns"))
            )
    return reduce(DataFrame.unionByName, profiles).select(
        "table_name", inline("columns")
    )


def dq_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate natural keys, distinguishing exact duplicates (harmless redeliveries) from conflicting rows."""
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )
    ledger = spark.read.schema(schemas.LEDGER_SCHEMA).parquet(
        f"{source}/gl_entries.parquet"
    )
    payments = spark.read.schema(schemas.PAYMENTS_SCHEMA).parquet(
        f"{source}/payments.parquet"
    )
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    risk = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )

    current_scores = risk.where(
        (col("record_type") == "credit_score") & col("is_current")
    )
    checks = {
        "txn_id": (transactions, col("txn_id")),
        "entry_id": (ledger, col("entry_id")),
        "payment_reference": (payments, col("reference")),
        "account_number": (accounts, concat("sort_code", lit("/"), "account_number")),
        "current_score": (current_scores, col("customer_id")),
    }
    duplicates = []
    for name, (df, key) in checks.items():
        # Shuffle two 64-bit hashes instead of the wide row. xxhash64 skips nulls, so add a null flag per column.
        hash_inputs = [
            expr for column in df.columns for expr in (isnull(column), column)
        ]
        duplicates.append(
            df.where(key.isNotNull())
            .groupBy(
                key.alias("key_value"),
                xxhash64(lit(1), *hash_inputs),
                xxhash64(lit(2), *hash_inputs),
            )
            .agg(count("*").alias("copies"))
            .groupBy("key_value")
            .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
            .where(col("row_count") > 1)
            .select(
                lit(name).alias("check_name"),
                col("key_value").cast("string"),
                "row_count",
                "distinct_rows",
            )
        )
    return reduce(DataFrame.unionByName, duplicates).withColumn(
        "is_conflict", col("distinct_rows") > 1
    )


def zero_amount_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down zero-amount transactions by type and channel to help identify the faulty upstream system."""
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )

    # Only the few zero-amount rows need account and date, so null them out elsewhere to reduce shuffle size.
    is_zero = col("amount") == 0
    return (
        transactions.select(
            "txn_id",
            "txn_type",
            "channel",
            when(is_zero, col("account_id")).alias("zero_account"),
            when(is_zero, col("txn_date")).alias("zero_date"),
        )
        .distinct()
        .groupBy("txn_type", "channel")
        .agg(
            count("zero_date").alias("zero_count"),
            count_distinct("zero_account").alias("account_count"),
            F.min("zero_date").alias("first_date"),
            F.max("zero_date").alias("last_date"),
            count("*").alias("txn_count"),
        )
        .where(col("zero_count") > 0)
        .withColumn("zero_pct", col("zero_count") * 100.0 / col("txn_count"))
    )
