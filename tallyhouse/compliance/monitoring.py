"""Transaction monitoring: four detection rules, the full-history alerting job, and estimates for tuning thresholds.

Each rule evaluates completed transactions on accounts in the latest extract, covering all of a customer's accounts.
"""

from dataclasses import astuple, dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    length,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from tallyhouse.operators.ordered import add_row_numbers, add_running_aggregates
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import new_scratch_path

ALERT_KEY = ["customer_id", "alert_type", "alert_day"]

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14
TRAILING_DAYS = 30


@dataclass(frozen=True)
class Thresholds:
    """Detection thresholds for the monitoring rules. Amounts are in pounds."""

    reporting_amount: Decimal = Decimal(10_000)
    multiple_of_mean: Decimal = Decimal(20)
    structuring_amount: Decimal = Decimal(9_000)
    structuring_count: int = 3
    structuring_days: int = 7
    rapid_amount: Decimal = Decimal(5_000)
    rapid_share: Decimal = Decimal("0.9")
    rapid_hours: int = 72
    dormant_days: int = 90

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0 or self.rapid_share > 1:
            raise ValueError(
                "every threshold must be positive, and rapid_share at most 1"
            )


DEFAULT_THRESHOLDS = Thresholds()


def build_large_amount_conditions(
    abs_amount: Column, thresholds: Thresholds
) -> tuple[Column, Column]:
    """Build the reporting-amount and multiple-of-mean conditions, using the row's ``turnover`` and ``txn_count``."""
    over_mean = (
        abs_amount * col("txn_count") > col("turnover") * thresholds.multiple_of_mean
    )
    return abs_amount >= thresholds.reporting_amount, over_mean


def detect_large_amounts(
    transactions: DataFrame, owners: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return transactions that are large in absolute terms or against the customer mean (compared without division)."""
    abs_amount = F.abs("amount")
    turnover = col("turnover")
    txn_count = col("txn_count")
    over_threshold, over_mean = build_large_amount_conditions(abs_amount, thresholds)
    customer_totals = (
        transactions.groupBy("account_id")
        .agg(F.sum(abs_amount).alias("turnover"), count("*").alias("txn_count"))
        .join(owners, "account_id")
        .groupBy("customer_id")
        .agg(F.sum(turnover).alias("turnover"), F.sum(txn_count).alias("txn_count"))
    )
    # The totals are already partitioned by customer, but Spark only splits a skewed partition if they are reshuffled.
    owners_with_totals = owners.join(customer_totals.hint("rebalance"), "customer_id")
    return (
        transactions.join(owners_with_totals, "account_id")
        .select(
            "txn_id",
            "customer_id",
            "txn_date",
            "amount",
            (turnover.cast("double") / txn_count).alias("customer_mean"),
            over_threshold.alias("over_threshold"),
            over_mean.alias("over_mean"),
        )
        .where(col("over_threshold") | col("over_mean"))
    )


def aml_large_amounts(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag transactions that reach the reporting amount or far exceed their customer's average."""
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )
    return detect_large_amounts(
        transactions, accounts.select("account_id", "customer_id"), thresholds
    )


def detect_structuring(
    transactions: DataFrame, owners: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return sliding windows that end on a credit just under the reporting amount and contain enough such credits.

    Each account's daily total is exploded into the windows that contain it, which avoids a per-customer sort.
    """
    amount = col("amount")
    window_ends = sequence(
        "txn_date", date_add("txn_date", thresholds.structuring_days - 1)
    )
    return (
        transactions.where(
            (amount >= thresholds.structuring_amount)
            & (amount < thresholds.reporting_amount)
        )
        .groupBy("account_id", "txn_date")
        .agg(count("*").alias("txn_count"), F.sum(amount).alias("amount"))
        .join(owners, "account_id")
        .withColumn("window_end", explode(window_ends))
        .groupBy("customer_id", "window_end")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.sum("txn_count").alias("txn_count"),
            count_distinct("account_id").alias("account_count"),
            F.sum(amount).cast(MONEY_TYPE).alias("window_amount"),
        )
        .where(
            (col("last_date") == col("window_end"))
            & (col("txn_count") >= thresholds.structuring_count)
        )
        .drop("last_date")
    )


def aml_structuring(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find customers who receive several amounts just under the reporting amount within a few days."""
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )
    return detect_structuring(
        transactions, accounts.select("account_id", "customer_id"), thresholds
    )


def rapid_movement(
    transactions: DataFrame, owners: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Match each large credit to the customer's next debit of all or most of its amount within ``rapid_hours``.

    A range join of credits to debits would be quadratic for a high-volume customer. Instead, amounts are bucketed
    into dyadic intervals: aligned blocks of 1, 2, 4, ... pence. A credit's matching range is the union of a few
    blocks, and a debit belongs to one block per level. Finding the next debit in each block is then a running
    minimum, with a logarithmic number of rows per transaction.
    """
    min_share = thresholds.rapid_share
    amount = col("amount")
    level = col("level")
    low = col("low")
    high = col("high")
    pence = (F.abs(amount) * 100).cast("bigint")

    # For a credit, [low, high] is the range of matching debit amounts. For a debit, it is the range of matching credit
    # amounts, which bounds the largest block needed. Repartition first to spread the explode's fan-out across tasks.
    txn_levels = (
        transactions.where(
            (amount >= thresholds.rapid_amount)
            | (amount <= -thresholds.rapid_amount * min_share)
        )
        .join(owners, "account_id")
        .select("customer_id", "txn_id", "txn_timestamp", "amount")
        .repartition(
            int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "txn_id",
        )
        .withColumn(
            "low",
            when(amount > 0, ceil(pence * min_share).cast("bigint")).otherwise(pence),
        )
        .withColumn(
            "high",
            when(amount > 0, pence).otherwise(ceil(pence / min_share).cast("bigint")),
        )
        .withColumn(
            "level", explode(sequence(lit(0), length(F.bin(high - low + 1)) - 1))
        )
    )
    # At each level, a credit needs the first or last block in its range only if the sibling block extends outside it.
    first_block = call_function("shiftright", low - 1, level) + 1
    last_block = call_function("shiftright", high + 1, level) - 1
    credit_blocks = when(
        first_block <= last_block,
        array(
            when(first_block % 2 == 1, first_block),
            when(last_block % 2 == 0, last_block),
        ),
    )
    debit_blocks = array(call_function("shiftright", low, level))
    txn_blocks = (
        txn_levels.withColumn(
            "block", explode(when(amount > 0, credit_blocks).otherwise(debit_blocks))
        )
        .where(col("block").isNotNull())
        .withColumn(
            "debit", when(amount < 0, struct("txn_timestamp", "txn_id", "amount"))
        )
        .drop("low", "high")
    )
    # Sort by descending timestamp with credits first on ties, so a credit matches only strictly later debits.
    with_next_debit = add_running_aggregates(
        txn_blocks,
        ["customer_id", "level", "block"],
        [desc("txn_timestamp"), amount < 0, "txn_id"],
        {"debit": F.min},
    )
    delay = col("debit.txn_timestamp") - col("txn_timestamp")
    return (
        with_next_debit.where(
            (amount > 0) & (delay <= lit(timedelta(hours=thresholds.rapid_hours)))
        )
        .groupBy("txn_id", "customer_id", "txn_timestamp", "amount")
        .agg(F.min("debit").alias("debit"))
        .select(
            col("txn_id").alias("credit_txn_id"),
            "customer_id",
            col("txn_timestamp").alias("credit_timestamp"),
            amount.alias("credit_amount"),
            col("debit.txn_id").alias("debit_txn_id"),
            col("debit.txn_timestamp").alias("debit_timestamp"),
            F.abs("debit.amount").alias("debit_amount"),
        )
    )


def aml_rapid_movement(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find large credits soon followed by a debit of all or most of the amount, each with the first such debit."""
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_timestamp", "amount")
        .distinct()
    )
    return rapid_movement(
        transactions, accounts.select("account_id", "customer_id"), thresholds
    )


def dormant_reactivation(
    transactions: DataFrame, owners: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the first active day after each dormant period. Daily aggregation bounds the window partition size."""
    previous_date = lag("reactivation_date").over(
        Window.partitionBy("account_id").orderBy("reactivation_date")
    )
    return (
        transactions.groupBy("account_id", col("txn_date").alias("reactivation_date"))
        .agg(
            count("*").alias("txn_count"),
            F.sum(F.abs("amount")).cast(MONEY_TYPE).alias("day_amount"),
        )
        .withColumn("previous_date", previous_date)
        .withColumn("idle_days", datediff("reactivation_date", "previous_date"))
        .where(col("idle_days") >= thresholds.dormant_days)
        .join(owners, "account_id")
        .select(
            "account_id",
            "reactivation_date",
            "customer_id",
            "previous_date",
            "idle_days",
            "txn_count",
            "day_amount",
        )
    )


def aml_dormant_reactivation(
    spark: SparkSession, source: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the days on which a dormant account becomes active again."""
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )
    return dormant_reactivation(
        transactions, accounts.select("account_id", "customer_id"), thresholds
    )


def build_alerts(
    large_hits: DataFrame,
    structuring_hits: DataFrame,
    rapid_hits: DataFrame,
    dormant_hits: DataFrame,
) -> DataFrame:
    """Aggregate rule hits into one open alert per customer, rule and day, with the hit count and maximum amount."""
    return (
        large_hits.select("customer_id", lit("large_cash"), "txn_date", F.abs("amount"))
        .union(
            structuring_hits.select(
                "customer_id", lit("structuring"), "window_end", "window_amount"
            )
        )
        .union(
            rapid_hits.select(
                "customer_id",
                lit("rapid_movement"),
                to_date("debit_timestamp"),
                "credit_amount",
            )
        )
        .union(
            dormant_hits.select(
                "customer_id",
                lit("dormant_reactivation"),
                "reactivation_date",
                "day_amount",
            )
        )
        .toDF(*ALERT_KEY, "amount")
        .groupBy(ALERT_KEY)
        .agg(
            count("*").alias("hit_count"),
            F.max("amount").cast(MONEY_TYPE).alias("trigger_amount"),
        )
        .withColumn("status", lit("open"))
    )


def append_new_alerts(alerts: DataFrame, table: str) -> DataFrame:
    """Append alerts that are not yet in the table, assigning sequential IDs, and return the full table."""
    spark = alerts.sparkSession

    # Create an empty table on the first run.
    empty_alerts = alerts.limit(0).select(
        lit(None).cast("bigint").alias("alert_id"), "*"
    )
    empty_alerts.write.mode("ignore").parquet(table)
    existing_alerts = spark.read.schema(empty_alerts.schema).parquet(table)
    last_id = existing_alerts.agg(F.max("alert_id")).first()[0] or 0
    new_alerts = alerts.join(existing_alerts, ALERT_KEY, "left_anti")
    numbered_alerts = add_row_numbers(
        new_alerts,
        ["alert_day", "customer_id", "alert_type"],
        "alert_id",
        after=last_id,
    )
    numbered_alerts.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def aml_monitoring_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all monitoring rules and store one alert per customer, rule and day in ``monitoring_alerts``.

    New alerts are appended with sequential IDs. Existing alerts are never modified, because investigators
    may already be working on them. This scans the full history; use ``monitor_batch`` for incremental nightly runs.
    """
    target = target or new_scratch_path(spark)
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )

    owners = accounts.select("account_id", "customer_id")
    completed_txns = transactions.where(col("status") == "completed")
    dated_txns = completed_txns.select(
        "txn_id", "account_id", "txn_date", "amount"
    ).distinct()
    timestamped_txns = completed_txns.select(
        "txn_id", "account_id", "txn_timestamp", "amount"
    ).distinct()
    large_hits = detect_large_amounts(dated_txns, owners, thresholds)
    structuring_hits = detect_structuring(dated_txns, owners, thresholds)
    rapid_hits = rapid_movement(timestamped_txns, owners, thresholds)
    dormant_hits = dormant_reactivation(dated_txns, owners, thresholds)
    return append_new_alerts(
        build_alerts(large_hits, structuring_hits, rapid_hits, dormant_hits),
        f"{target}/monitoring_alerts",
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of absolute amounts per month and transaction type."""
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "txn_date", "txn_type", "amount")
        .distinct()
    )
    percentiles = percentile_approx(
        F.abs("amount"), [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return transactions.groupBy(
        trunc("txn_date", "month").alias("report_month"), "txn_type"
    ).agg(
        count("*").alias("txn_count"),
        percentiles[0].alias("p50"),
        percentiles[1].alias("p95"),
        percentiles[2].alias("p99"),
        F.max(F.abs("amount")).alias("max_amount"),
    )


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct active customers per channel.

    Builds one HyperLogLog sketch per channel and day; the trailing count comes from the union of those sketches.
    """
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "channel")
        .distinct()
    )

    is_window_end = col("day") == col("txn_date")
    return (
        transactions.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy(
            coalesce("channel", lit("unknown")).alias("channel"),
            col("txn_date").alias("day"),
        )
        .agg(
            count("*").alias("txn_count"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
        .withColumn("customers_1d", hll_sketch_estimate("customers"))
        .withColumn(
            "txn_date", explode(sequence("day", date_add("day", TRAILING_DAYS - 1)))
        )
        .groupBy("channel", "txn_date")
        .agg(
            F.max(when(is_window_end, col("txn_count"))).alias("txn_count"),
            F.max(when(is_window_end, col("customers_1d"))).alias("customers_1d"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_30d"),
        )
        .where(col("txn_count").isNotNull())
    )
