"""Nightly incremental load: apply one batch to the warehouse and publish its marts.

A batch covers source rows with an arrival time up to the end of the batch date, regardless of when they landed,
and reports on the previous day. A run stages new data, updates the dimensions and facts, and writes the marts.
It writes its control totals last, which publishes all its marts atomically. A failed batch can be rerun, and the
latest batch can be rerun to pick up late-arriving rows.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.defaults import BATCH_DATE
from tallyhouse.plans import star_updates
from tallyhouse.plans.mart_releases import MARTS, release_mart
from tallyhouse.plans.runs import plan_next_run
from tallyhouse.quality.observed import ROW_COUNT, metrics_to_dataframe
from tallyhouse.storage import new_scratch_path

# Month-end close batches for November and December 2024.
MONTH_END_BATCHES = (date(2024, 12, 1), BATCH_DATE)

# Marts that depend only on the star schema.
CORE_MARTS = ("rpt_daily_pnl", "rpt_product_performance")


def run_batch(
    spark: SparkSession,
    source: str,
    target: str,
    batch_date: date,
    marts: Sequence[str],
) -> DataFrame:
    """Load a batch and publish the given marts. Return ``batch_date``, ``table_name``, ``measure`` and ``value``.

    The first batch into a target is a full load, and batches older than the latest are rejected. Rerunning the
    latest batch on an unchanged source writes nothing.
    """
    run = plan_next_run(spark, source, target, batch_date)
    totals = run.last_totals
    is_up_to_date = (
        run.is_quiet
        and not run.news
        and run.report_date == run.last_report_date
        and set(marts) <= set(totals)
    )
    if not is_up_to_date:
        run.start()
        with ThreadPoolExecutor(len(MARTS)) as pool:
            update_futures = [
                pool.submit(
                    inheritable_thread_target(spark)(star_updates.update_ledger), run
                )
            ]
            update_futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(star_updates.update_histories), run
                )
            )
            totals = star_updates.update_dimensions(
                run
            ) | star_updates.update_transactions(run)
            for future in update_futures:
                totals |= future.result()
            mart_futures = {
                name: pool.submit(
                    inheritable_thread_target(spark)(release_mart), run, name
                )
                for name in marts
            }
        totals |= {
            name: mart_future.result() for name, mart_future in mart_futures.items()
        }

    control_totals = metrics_to_dataframe(spark, totals).select(
        lit(batch_date).alias("batch_date"), "*"
    )
    if not is_up_to_date:
        control_totals.coalesce(1).write.parquet(
            f"{target}/load_totals/run={run.number}"
        )
    return control_totals


def load_batch(
    spark: SparkSession, source: str, target: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Load one batch into the star schema and the two core marts, and return each table's row count and total."""
    is_row_count = col("measure") == ROW_COUNT
    return (
        run_batch(spark, source, target, batch_date, CORE_MARTS)
        .where(~col("table_name").startswith("stg_"))
        .groupBy("batch_date", "table_name")
        .agg(
            F.max(when(is_row_count, col("value"))).cast("bigint").alias("row_count"),
            F.max(when(~is_row_count, col("value"))).alias("amount_total"),
        )
    )


def refresh_marts(
    spark: SparkSession, source: str, target: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Load one batch into the star schema, refresh all seven marts, and return the marts' control totals."""
    return run_batch(spark, source, target, batch_date, list(MARTS)).where(
        col("table_name").isin(*MARTS)
    )


def warehouse_nightly_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_dates: Sequence[date] = MONTH_END_BATCHES,
) -> DataFrame:
    """Load batches in date order, to catch up or backfill, and return the control totals after each batch."""
    target = target or new_scratch_path(spark)
    return reduce(
        DataFrame.union,
        [load_batch(spark, source, target, day) for day in sorted(set(batch_dates))],
    )


def mart_nightly_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_dates: Sequence[date] = MONTH_END_BATCHES,
) -> DataFrame:
    """Refresh all seven marts for each batch in date order, and return their control totals after each batch."""
    target = target or new_scratch_path(spark)
    return reduce(
        DataFrame.union,
        [refresh_marts(spark, source, target, day) for day in sorted(set(batch_dates))],
    )
