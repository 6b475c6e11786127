"""Change detection and output versioning for one run of the nightly load.

A row's ``ingested_at`` identifies its batch, not when it landed: part of a delivery can arrive weeks after the
rest was loaded. A run therefore cannot rely on a high-water mark. It computes a checksum of each feed's ids per
ingestion date, and reprocesses every date whose checksum differs from that of the last completed run.

Runs are numbered by their batch date and attempt, as in 20250101001. A run appends rows under ``run=<number>`` and
writes full table versions under ``release=<number>``. Both become visible only once the run has written its control
totals, so the previous releases remain current if a run fails.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_date, to_json

from tallyhouse.functions.conventions import month_key
from tallyhouse.operators.changes import merge_number
from tallyhouse.operators.repeats import distinct_rows
from tallyhouse.quality.checks import SOURCE_TABLES, Rule
from tallyhouse.quality.observed import (
    CHECKED_TABLES,
    ControlCheckError,
    Metrics,
    build_load_rules,
    observe_write,
    get_table_rules,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.marks import compute_daily_checksums
from tallyhouse.storage import list_committed_paths, glob_paths

MAX_RUNS_PER_DAY = 1000

# The key columns that identify a record in each feed.
FEED_KEY_COLUMNS = {
    "bank_customers": ("customer_id", "extract_date"),
    "bank_accounts": ("account_id", "extract_date"),
    "bank_transactions": ("txn_id",),
    "gl_entries": ("entry_id",),
    "aml_alerts": ("alert_id", "updated_at"),
    "risk_records": ("record_id",),
    "crm_records": ("record_id",),
    "treasury_records": ("record_id",),
}

# A change in one of these feeds can make any stored fact stale.
MASTER_FEEDS = ("bank_customers", "bank_accounts", "reference_data")

LOAD_TOTALS_SCHEMA = (
    "batch_date date, table_name string, measure string, value decimal(28,2)"
)


def list_completed_runs(spark: SparkSession, target: str) -> list[int]:
    return [
        merge_number(path)
        for path in list_committed_paths(spark, f"{target}/load_totals/run=*")
    ]


def parse_batch_date(run_no: int) -> date:
    return date.fromisoformat(str(run_no // MAX_RUNS_PER_DAY))


def read_feed_as_of(
    spark: SparkSession, source: str, feed: str, batch_date: date
) -> DataFrame:
    """Read a feed's rows ingested on or before ``batch_date``. Reference data has no ingestion time and is read as is."""
    df = spark.read.schema(schemas.FEED_SCHEMAS[feed]).parquet(
        f"{source}/{feed}.parquet"
    )
    return (
        df.where(to_date("ingested_at") <= batch_date)
        if feed in FEED_KEY_COLUMNS
        else df
    )


def compute_arrival_checksums(
    spark: SparkSession, source: str, batch_date: date
) -> DataFrame:
    """Compute a ``checksum`` per ``feed`` and ingestion ``day``, plus one for the products and chart of accounts."""
    reference_data = read_feed_as_of(spark, source, "reference_data", batch_date).where(
        col("ref_type").isin("product", "gl_account")
    )
    reference_json = reference_data.select(
        to_json(struct("*")).alias("row"), lit(None).cast("date").alias("ingested_at")
    )
    checksums = {"reference_data": compute_daily_checksums(reference_json, "row")}
    for feed, key_columns in FEED_KEY_COLUMNS.items():
        checksums[feed] = compute_daily_checksums(
            read_feed_as_of(spark, source, feed, batch_date), *key_columns
        )
    return reduce(
        DataFrame.union,
        [df.select(lit(feed).alias("feed"), "*") for feed, df in checksums.items()],
    )


@dataclass(frozen=True)
class Run:
    """An attempt to load a batch. ``news`` maps each changed feed to the ingestion dates that have changed.

    ``is_quiet`` is true if the previous attempt completed and no master feed has changed. The run then only has to
    append to the stored data. Any other run first reconciles all stored facts with the dimensions.
    """

    spark: SparkSession
    source: str
    target: str
    number: int
    finished: list[int]
    checksums: pa.Table
    news: dict[str, list[date]]
    is_quiet: bool
    last_totals: dict[str, Metrics]

    @property
    def batch_date(self) -> date:
        return parse_batch_date(self.number)

    @property
    def report_date(self) -> date:
        return self.batch_date - timedelta(days=1)

    @property
    def last_report_date(self) -> date:
        return parse_batch_date(self.finished[-1]) - timedelta(days=1)

    def feed(self, name: str) -> DataFrame:
        return read_feed_as_of(self.spark, self.source, name, self.batch_date)

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(f"{self.target}/{name}", "parquet", schema)

    def release_folder(self, table: str) -> str:
        return f"{self.target}/{table}/release={self.number}"

    def release(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as this run's release of a table and read it back."""
        df.write.parquet(self.release_folder(table))
        return self.spark.read.schema(df.schema).parquet(self.release_folder(table))

    def last_release(self, table: str, schema: str) -> DataFrame:
        """Read the table's latest release from a completed run, or return an empty DataFrame if there is none."""
        release_paths = list_committed_paths(
            self.spark, f"{self.target}/{table}/release=*"
        )
        completed_paths = [
            path for path in release_paths if merge_number(path) in self.finished
        ]
        return self.spark.read.schema(schema).parquet(*completed_paths[-1:])

    def start(self) -> None:
        """Record the attempt and its feed checksums, which become the change detection baseline if it completes."""
        path = f"{self.target}/load_arrivals/release={self.number}"
        self.spark.createDataFrame(self.checksums).coalesce(1).write.parquet(path)


def plan_next_run(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Run:
    """Plan the batch's next run without writing anything. Data collected to the driver is bounded by the number of days."""
    last_started_run = max(
        map(merge_number, glob_paths(spark, f"{target}/load_arrivals/release=*")),
        default=0,
    )
    if last_started_run and batch_date < parse_batch_date(last_started_run):
        raise ValueError(
            f"the warehouse has already seen the later batch of {parse_batch_date(last_started_run)}"
        )
    run_no = max(last_started_run, int(f"{batch_date:%Y%m%d}") * MAX_RUNS_PER_DAY) + 1
    if run_no % MAX_RUNS_PER_DAY == 0:
        raise ValueError(
            f"the batch of {batch_date} has used up its attempts; go on with the next one"
        )
    completed_runs = list_completed_runs(spark, target)

    checksums = compute_arrival_checksums(spark, source, batch_date)
    last_checksum_paths = [
        f"{target}/load_arrivals/release={last_run}" for last_run in completed_runs[-1:]
    ]
    last_checksums = set(
        spark.read.schema(checksums.schema).parquet(*last_checksum_paths).collect()
    )
    checksums = checksums.toArrow()
    changed_dates_by_feed = defaultdict(list)
    for feed, day, checksum in zip(*checksums.to_pydict().values()):
        if (feed, day, checksum) not in last_checksums:
            changed_dates_by_feed[feed].append(day)

    last_totals = defaultdict(dict)
    last_totals_paths = [
        f"{target}/load_totals/run={last_run}" for last_run in completed_runs[-1:]
    ]
    for row in (
        spark.read.schema(LOAD_TOTALS_SCHEMA).parquet(*last_totals_paths).collect()
    ):
        last_totals[row.table_name][row.measure] = row.value
    is_append_only = completed_runs[-1:] == [
        last_started_run
    ] and changed_dates_by_feed.keys().isdisjoint(MASTER_FEEDS)
    return Run(
        spark,
        source,
        target,
        run_no,
        completed_runs,
        checksums,
        dict(changed_dates_by_feed),
        is_append_only,
        dict(last_totals),
    )


def stage_new_rows(
    run: Run,
    source_table: str,
    staging_table: str,
    columns: Sequence[str],
    business_date_column: str,
) -> tuple[DataFrame, Metrics]:
    """Deduplicate and stage rows not yet staged by a completed run. Return all staged rows and the new rows' metrics.

    The first of ``columns`` is the id. Staged rows also have the ``month_key`` of their business date and their
    ``run``. Row-level rule violations are counted during the write; only a missing id, date or amount fails the load.
    """
    feed = SOURCE_TABLES[source_table][0]
    amount_columns = CHECKED_TABLES[source_table]
    staging_path = f"{run.target}/{staging_table}"
    changed_dates = run.news.get(feed, [])
    in_changed_dates = to_date("ingested_at").isin(changed_dates)
    new_rows = (
        run.feed(feed)
        .where(in_changed_dates)
        .select(
            *columns, "ingested_at", month_key(business_date_column).alias("month_key")
        )
    )
    schema = f"{new_rows.schema.toDDL()}, run bigint"

    def read_staged_rows(run_numbers: Sequence[int]) -> DataFrame:
        reader = run.spark.read.schema(schema)
        return reader.option("basePath", staging_path).parquet(
            *(f"{staging_path}/run={run_no}" for run_no in run_numbers)
        )

    new_rows = distinct_rows(new_rows, columns[0])
    if overlapping_runs := [
        run_no
        for run_no in run.finished
        if changed_dates and parse_batch_date(run_no) >= min(changed_dates)
    ]:
        new_rows = new_rows.join(
            read_staged_rows(overlapping_runs).where(in_changed_dates),
            columns[0],
            "left_anti",
        )

    def write_staged_rows(df: DataFrame) -> None:
        df.write.partitionBy("month_key").parquet(f"{staging_path}/run={run.number}")

    is_complete = reduce(
        and_,
        [
            col(name).isNotNull()
            for name in (columns[0], business_date_column, *amount_columns)
        ],
    )
    rules = [
        Rule("complete", source_table, col(columns[0]), is_complete),
        *get_table_rules(source_table, build_load_rules()),
    ]
    metrics = observe_write(new_rows, write_staged_rows, amount_columns, rules)
    if metrics["complete"]:
        raise ControlCheckError(
            f"{metrics['complete']:.0f} new rows of {feed} lack their id, date or amount"
        )
    return read_staged_rows([*run.finished, run.number]), metrics
