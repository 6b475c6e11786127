"""Build the seven marts of a nightly run from the stored facts, dimensions and incrementally maintained totals.

Alerts, cases, complaints and treasury records have no fact table, and are read from their feeds.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lit, row_number

from tallyhouse.defaults import HISTORY_START
from tallyhouse.finance import ledger, regulatory
from tallyhouse.functions.conventions import month_key
from tallyhouse.plans.runs import Run
from tallyhouse.plans.star_updates import (
    ACCOUNT_TOTALS_SCHEMA,
    DAILY_LEDGER_TOTALS_SCHEMA,
    get_restated_accounts,
    read_completed_transactions,
)
from tallyhouse.quality.observed import Metrics, write_and_verify
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.warehouse import dimensions, facts, marts

DEPOSITS_SCHEMA = f"report_date date, deposits {MONEY_TYPE}"
MIN_DATE = date(1900, 1, 1)


class Mart(NamedTuple):
    """A mart's build function and the columns summed for its control totals.

    A mart with a ``period`` column retains the rows of earlier months as written by the last run of each month.
    """

    derive: Callable[[Run], DataFrame]
    totals: Sequence[str]
    period: str | None = None


def get_account_holdings(run: Run) -> DataFrame:
    """Return the account dimension enriched with each account's product id and opening balance."""
    opening_balances = run.table("stg_account_extract", schemas.ACCOUNTS_SCHEMA).select(
        "account_id", "product_id", "opening_balance"
    )
    return (
        run.table("dim_account")
        .withColumnRenamed("account_status", "status")
        .join(opening_balances, "account_id")
    )


def read_account_totals(run: Run) -> DataFrame:
    return run.spark.read.schema(ACCOUNT_TOTALS_SCHEMA).parquet(
        run.release_folder("account_totals")
    )


def read_daily_ledger_totals(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the ledger totals per day, account and cost centre, and the chart of accounts."""
    chart_of_accounts = dimensions.build_ledger_account_dimension(
        run.feed("reference_data")
    )
    return (
        run.spark.read.schema(DAILY_LEDGER_TOTALS_SCHEMA).parquet(
            run.release_folder("ledger_days")
        ),
        chart_of_accounts,
    )


def get_latest_alerts(run: Run) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy("alert_id").orderBy(desc("updated_at"))
    )
    return (
        run.feed("aml_alerts")
        .withColumn("recency", recency_rank)
        .where(col("recency") == 1)
    )


def customer_mart(run: Run) -> DataFrame:
    """Build the customer 360 mart, using only recent fact partitions for activity and account totals for balances."""
    first_month = month_key(add_months(lit(run.report_date), -marts.RECENT_MONTHS))
    recent_transactions = run.table(
        "fact_transactions", facts.TRANSACTION_AMOUNTS_SCHEMA
    ).where(col("month_key") >= first_month)
    totals = read_account_totals(run).withColumns(
        {"txn_date": lit(MIN_DATE), "status": lit("completed")}
    )
    transactions = (
        recent_transactions.drop("status")
        .withColumn("txn_count", lit(1))
        .unionByName(totals, allowMissingColumns=True)
    )
    complaints = run.feed("crm_records").where(col("record_type") == "complaint")
    return marts.build_customer_360(
        run.table("dim_customer"),
        get_account_holdings(run),
        transactions,
        get_latest_alerts(run),
        complaints,
        run.report_date,
    )


def result_mart(run: Run) -> DataFrame:
    return ledger.compute_daily_pnl(*read_daily_ledger_totals(run))


def alert_mart(run: Run) -> DataFrame:
    return marts.build_aml_summary(
        get_latest_alerts(run),
        run.feed("risk_records").where(col("record_type") == "aml_case"),
    )


def product_mart(run: Run) -> DataFrame:
    return marts.build_product_performance(
        get_account_holdings(run), read_account_totals(run), run.report_date
    )


def liquidity_mart(run: Run) -> DataFrame:
    """Build the liquidity coverage mart and store the deposit totals per valuation date for the next run.

    If ``run.is_quiet`` and there is no new valuation date, only accounts with late-arriving rows are recomputed.
    """
    treasury = run.feed("treasury_records")
    valuation_dates = regulatory.get_valuation_dates(treasury)
    previous_deposits = run.last_release("deposit_totals", DEPOSITS_SCHEMA)
    if (
        run.is_quiet
        and "rpt_liquidity_coverage" in run.last_totals
        and valuation_dates
        == sorted(
            row.report_date
            for row in previous_deposits.collect()
            if row.report_date <= run.last_report_date
        )
    ):
        accounts, daily_movements = get_restated_accounts(run)
        baseline_deposits = regulatory.compute_deposits_by_date(
            accounts, daily_movements.where(~col("is_new")), valuation_dates
        )
        deltas = regulatory.compute_deposits_by_date(
            accounts, daily_movements, valuation_dates
        ).union(baseline_deposits.select("report_date", -col("deposits")))
        deposits = (
            previous_deposits.union(deltas)
            .groupBy("report_date")
            .agg(F.sum("deposits").cast(MONEY_TYPE).alias("deposits"))
        )
    else:
        deposits = regulatory.compute_deposits_by_date(
            run.table("stg_account_extract"),
            read_completed_transactions(run),
            valuation_dates,
        )
    return regulatory.compute_coverage_from_deposits(
        treasury, run.release("deposit_totals", deposits)
    )


def capital_mart(run: Run) -> DataFrame:
    """Build the regulatory capital mart for dates up to the report month and no earlier than the ledger's first month."""
    capital_dates = regulatory.get_capital_dates(run.report_date)
    capital_dates = [
        day for day in capital_dates if day >= HISTORY_START
    ] or capital_dates[-1:]
    return regulatory.compute_capital_adequacy(
        regulatory.compute_ledger_balances(
            *read_daily_ledger_totals(run), capital_dates
        ),
        capital_dates,
    )


def arrears_mart(run: Run) -> DataFrame:
    return marts.build_arrears_ageing(
        get_account_holdings(run), read_account_totals(run), run.report_date
    )


MARTS = {
    "rpt_customer_360": Mart(
        customer_mart,
        ["total_balance", "txn_count_3m", "aml_alert_count", "complaint_count"],
    ),
    "rpt_daily_pnl": Mart(result_mart, ["amount"]),
    "rpt_aml_summary": Mart(
        alert_mart, ["total_alerts", "alerts_open", "cases_opened"]
    ),
    "rpt_product_performance": Mart(
        product_mart, ["total_balance"], period="report_month"
    ),
    "rpt_liquidity_coverage": Mart(liquidity_mart, ["total_hqla", "net_outflows"]),
    "rpt_regulatory_capital": Mart(capital_mart, ["cet1_capital", "total_rwa"]),
    "rpt_arrears_ageing": Mart(
        arrears_mart, ["account_count", "total_outstanding"], period="report_date"
    ),
}


def release_mart(run: Run, name: str) -> Metrics:
    """Write this run's release of a mart and verify the output against the totals observed during the write."""
    mart = MARTS[name]
    df = mart.derive(run)
    if mart.period:
        previous_release = run.last_release(name, df.schema.toDDL())
        df = (
            previous_release.where(col(mart.period) < run.report_date.replace(day=1))
            .union(df)
            .hint("rebalance")
        )
    return write_and_verify(df, run.release_folder(name), mart.totals)
