"""Point lookups for one account, customer or journal that read only a few Parquet pages of the fact tables.

The facts are partitioned by month and sorted by key within each partition, so reads can skip irrelevant data.
Each lookup works on both a fully rebuilt warehouse and an incrementally loaded one. In the latter, it includes
corrections for late-arriving rows and excludes transactions and ledger lines from incomplete runs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import HISTORY_START, REPORT_DATE
from tallyhouse.functions.conventions import month_key
from tallyhouse.operators.clustering import build_key_filter
from tallyhouse.plans.questions import read_warehouse_table
from tallyhouse.warehouse.statements import LINE_SORT_COLUMNS


def in_period(date_column: str, first_day: date, last_day: date) -> Column:
    """Build an inclusive date range filter, with a ``month_key`` predicate for partition pruning."""
    partition_filter = col("month_key").between(
        month_key(lit(first_day)), month_key(lit(last_day))
    )
    return partition_filter & col(date_column).between(first_day, last_day)


def fetch_transactions(
    spark: SparkSession,
    target: str,
    account_id: int,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Return one account's transactions of any status between two dates, from the transaction fact table."""
    return (
        read_warehouse_table(spark, target, "fact_transactions")
        .where(
            (col("account_id") == account_id)
            & in_period("txn_date", first_day, last_day)
        )
        .orderBy(*LINE_SORT_COLUMNS)
    )


def fetch_customer_transactions(
    spark: SparkSession,
    target: str,
    customer_id: int,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Return the transactions on all of one customer's accounts between two dates.

    The fact table is not sorted by customer, so the account dimension supplies the account ids for data skipping.
    If the customer has more accounts than ``build_key_filter`` can list, the month partitions are scanned in full.
    """
    customer_filter = col("customer_id") == customer_id
    accounts = (
        read_warehouse_table(spark, target, "dim_account")
        .where(customer_filter)
        .select("account_id")
    )
    return (
        read_warehouse_table(spark, target, "fact_transactions")
        .where(
            customer_filter
            & build_key_filter(accounts)
            & in_period("txn_date", first_day, last_day)
        )
        .orderBy(*LINE_SORT_COLUMNS)
    )


def fetch_balances(
    spark: SparkSession,
    target: str,
    account_id: int,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Return one account's end-of-day balances between two dates, from the daily balance fact table."""
    return (
        read_warehouse_table(spark, target, "fact_daily_balances")
        .where(
            (col("account_id") == account_id)
            & in_period("balance_date", first_day, last_day)
        )
        .orderBy("balance_date")
    )


def fetch_journal(spark: SparkSession, target: str, journal_id: str) -> DataFrame:
    """Return all lines of one journal from the ledger fact table, across all month partitions."""
    return (
        read_warehouse_table(spark, target, "fact_gl_entries")
        .where(col("journal_id") == journal_id)
        .orderBy("entry_id")
    )
