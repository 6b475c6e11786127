"""Account statements, clustered by account so that single-account lookups benefit from data skipping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_ym_interval,
    sequence,
    trunc,
)

from tallyhouse.defaults import HISTORY_START, REPORT_DATE
from tallyhouse.functions.conventions import build_turnover_aggregates
from tallyhouse.operators.clustering import DATA_SKIPPING_OPTIONS, write_clustered
from tallyhouse.operators.ordered import add_running_aggregates
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import new_scratch_path

LINE_SORT_COLUMNS = ["txn_date", "txn_timestamp", "txn_id"]
LINE_COLUMNS = [
    "account_id",
    *LINE_SORT_COLUMNS,
    "txn_type",
    "counterparty_name",
    "reference",
    "amount",
]


def statement_lines(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the ``transactions`` of the given ``accounts`` with a running ``balance`` from ``opening_balance``.

    The result is range-partitioned by account and time and sorted within partitions.
    A high-volume account can span several partitions.
    """
    openings = accounts.select(
        "account_id",
        col("opening_balance").alias("balance"),
        lit(True).alias("is_known"),
    )
    entries = transactions.withColumn("balance", col("amount").cast(MONEY_TYPE))
    running_balances = add_running_aggregates(
        entries.unionByName(openings, allowMissingColumns=True),
        keys=["account_id"],
        order=LINE_SORT_COLUMNS,
        aggregates={"balance": F.sum, "is_known": F.max},
    )
    return running_balances.where(col("is_known") & col("txn_id").isNotNull()).drop(
        "is_known"
    )


def build_monthly_statements(
    accounts: DataFrame, lines: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return one statement per account for each month in which it was open or had statement lines.

    The window function runs over monthly aggregates rather than individual lines.
    """
    month, zero = col("statement_month"), lit(0)
    monthly_activity = lines.groupBy(
        "account_id", trunc("txn_date", "month").alias("statement_month")
    ).agg(
        count("*").alias("line_count"),
        *build_turnover_aggregates("amount"),
        F.min("balance").alias("lowest_line"),
    )
    prior_months = (
        Window.partitionBy("account_id")
        .orderBy(month)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    net_flow = col("paid_in") - col("paid_out")
    brought_forward = col("brought_forward")
    was_open = greatest("opened_date", month) <= least("closed_date", F.last_day(month))
    months = sequence(
        lit(first_month), lit(last_month), make_ym_interval(months=lit(1))
    )
    return (
        accounts.withColumn("statement_month", explode(months))
        .join(monthly_activity, ["account_id", "statement_month"], "left")
        .fillna(0, ["line_count", "paid_in", "paid_out"])
        .withColumn(
            "brought_forward",
            col("opening_balance") + coalesce(F.sum(net_flow).over(prior_months), zero),
        )
        .where(was_open | (col("line_count") > 0))
        .select(
            "account_id",
            month,
            "customer_id",
            brought_forward.cast(MONEY_TYPE),
            "line_count",
            "paid_in",
            "paid_out",
            (brought_forward + net_flow).cast(MONEY_TYPE).alias("carried_forward"),
            least(brought_forward, "lowest_line")
            .cast(MONEY_TYPE)
            .alias("lowest_balance"),
        )
    )


def account_statements(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_month: date = HISTORY_START,
    last_month: date = REPORT_DATE,
) -> DataFrame:
    """Write monthly statements and their lines with running balances, clustered by account.

    Covers every account in the latest extract. Lines are completed transactions, and late-arriving ones are assigned
    to their transaction date. Activity before ``first_month`` is brought forward. A rerun overwrites both tables.
    """
    target = target or new_scratch_path(spark)
    first_month = first_month.replace(day=1)
    last_month = last_month.replace(day=1)
    if last_month < first_month:
        raise ValueError("the last month lies before the first")
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    completed = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
    )

    txn_date = col("txn_date")
    prior_txns = (
        completed.where(txn_date < first_month)
        .select("txn_id", "account_id", "amount")
        .distinct()
    )
    opening = (
        (col("opening_balance") + coalesce("moved", lit(0)))
        .cast(MONEY_TYPE)
        .alias("opening_balance")
    )
    scratch_path = new_scratch_path(spark)
    (
        accounts.join(
            prior_txns.groupBy("account_id").agg(F.sum("amount").alias("moved")),
            "account_id",
            "left",
        )
        .select("account_id", "customer_id", "opened_date", "closed_date", opening)
        .write.parquet(scratch_path)
    )
    accounts = spark.read.parquet(scratch_path)

    txns = (
        completed.where(txn_date.between(first_month, F.last_day(lit(last_month))))
        .select(LINE_COLUMNS)
        .distinct()
    )
    lines = statement_lines(accounts, txns)
    lines.write.options(**DATA_SKIPPING_OPTIONS).mode("overwrite").parquet(
        f"{target}/statement_lines"
    )
    lines = spark.read.schema(lines.schema).parquet(f"{target}/statement_lines")

    statements = build_monthly_statements(accounts, lines, first_month, last_month)
    write_clustered(
        statements, f"{target}/account_statements", ["account_id", "statement_month"]
    )
    return spark.read.parquet(f"{target}/account_statements")


def fetch_statement(
    spark: SparkSession,
    target: str,
    account_id: int,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Return an account's statement lines and balances for an inclusive date range, in chronological order."""
    return (
        spark.read.parquet(f"{target}/statement_lines")
        .where(
            (col("account_id") == account_id)
            & col("txn_date").between(first_day, last_day)
        )
        .orderBy(*LINE_SORT_COLUMNS)
    )
