"""Streaming jobs that ingest Parquet files from a landing directory and update tables with exactly-once semantics.

By default a job processes all available files and stops; calling it again resumes from its checkpoint.
``trigger`` takes the arguments of Spark's ``trigger``, so ``{"processingTime": "30 seconds"}`` keeps it running.

Data can arrive months late and no row may be dropped, so a watermark could never evict any state. These jobs
therefore keep their state in tables rather than in the executors' state store. A micro-batch is an ordinary
DataFrame, which is reduced before the shuffle. Each batch overwrites only directories with its own batch number and
reads state only from earlier batches, so replaying a batch after a failure is idempotent.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    to_date,
    try_divide,
    when,
    window,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.defaults import HIGH_RISK_SCORE
from tallyhouse.functions.conventions import date_key, record_hash
from tallyhouse.operators.changes import (
    current_rows,
    list_active_folders,
    write_change_set,
)
from tallyhouse.operators.clustering import any_of, build_key_filter, write_clustered
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import list_committed_paths, new_scratch_path

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
FILES_PER_BATCH = 10_000

# Accounts with at least this share of a batch's sample are salted, which limits salting to 100 hot keys.
HOT_ACCOUNT_SHARE = 0.01

# All alert windows start at midnight.
WINDOW_DURATIONS = {"day": "1 day", "week": "7 days"}
MAX_DELAY_HOURS = 168

SESSION_GAP_MINUTES = 30

BALANCE_KEY = ["account_id"]
WINDOW_KEY = ["window_start", "window_kind", "alert_type"]
SESSION_KEY = ["customer_id", "session_start"]

BALANCES_SCHEMA = """
    account_id bigint, txn_count bigint, net_amount decimal(18,2), balance decimal(18,2),
    last_txn_timestamp timestamp_ntz"""
ALERT_WINDOWS_SCHEMA = """
    window_kind string, window_start timestamp_ntz, window_end timestamp_ntz, alert_type string,
    alert_count bigint, total_amount decimal(18,2), high_score_count bigint"""
SESSIONS_SCHEMA = """
    customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, interaction_count bigint,
    unresolved_count bigint, sentiment_sum decimal(18,2), sentiment_count bigint"""


def stage_ledger_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping[str, str | bool] = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stage ledger files as they land. Each input row is staged exactly once, without deduplicating redeliveries."""
    ledger_lines = (
        spark.readStream.schema(schemas.LEDGER_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(landing)
    )
    batch_date_key = date_key(to_date("ingested_at")).cast("string")
    staged = ledger_lines.select(
        "entry_id",
        "journal_id",
        "entry_date",
        "account_code",
        "debit_amount",
        "credit_amount",
        lit("gl").alias("staged_from"),
        concat(lit("BATCH-"), batch_date_key, lit("-001")).alias("load_batch_id"),
        record_hash(
            ledger_lines.schema, ["entry_id", "debit_amount", "credit_amount"]
        ).alias("record_hash"),
    )
    query = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoints/stg_gl_stream")
        .trigger(**trigger)
        .start(f"{target}/stg_gl_stream")
    )
    query.awaitTermination()
    return spark.read.schema(staged.schema).parquet(f"{target}/stg_gl_stream")


def keep_first_deliveries(
    batch: DataFrame,
    batch_no: int,
    table: str,
    key: list[str],
    known_first: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate within the batch and against earlier batches, write the new rows to ``table`` and read them back.

    A redelivered row keeps its original ``ingested_at``. A batch is therefore compared only with stored rows from
    its own ingestion dates. The calendar bounds that list of dates, and the scan does not grow with table history.
    Rows in ``known_first`` are written without deduplication.
    """
    spark = batch.sparkSession
    day = date_key(to_date("ingested_at"))
    ingestion_columns = {"ingested_on": day, "ingested_month": floor(day / 100)}
    incoming = batch.withColumns(ingestion_columns).drop("ingested_at")
    new_rows = incoming.distinct()
    if batch_no > 0:
        days = [
            row.ingested_on
            for row in incoming.select("ingested_on").distinct().collect()
        ]
        existing = (
            spark.read.schema(f"{incoming.schema.toDDL()}, batch_no bigint")
            .parquet(table)
            .where(
                (col("batch_no") < batch_no)
                & col("ingested_month").isin({day // 100 for day in days})
            )
            .where(col("ingested_on").isin(days))
        )
        new_rows = new_rows.join(existing, key, "left_anti")
    if known_first is not None:
        new_rows = new_rows.unionByName(
            known_first.withColumns(ingestion_columns).drop("ingested_at")
        )
    new_rows.write.mode("overwrite").partitionBy("ingested_month").parquet(
        f"{table}/batch_no={batch_no}"
    )
    return spark.read.schema(incoming.schema).parquet(f"{table}/batch_no={batch_no}")


def dedup_transaction_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping[str, str | bool] = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Deduplicate transactions, keeping the first delivery of each regardless of how late it arrives."""
    table = f"{target}/transactions_unique"
    transactions = (
        spark.readStream.schema(schemas.TRANSACTIONS_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(landing)
        .select(
            "txn_id",
            "account_id",
            "txn_timestamp",
            "amount",
            "txn_type",
            "status",
            "ingested_at",
        )
    )
    query = (
        transactions.writeStream.foreachBatch(
            partial(keep_first_deliveries, table=table, key=["txn_id"])
        )
        .option("checkpointLocation", f"{target}/_checkpoints/transactions_unique")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()

    output_schema = transactions.drop("ingested_at").schema
    paths = [table] if list_committed_paths(spark, f"{table}/batch_no=*") else []
    return spark.read.schema(output_schema).parquet(*paths).select(*output_schema.names)


def enrich_transaction_stream(
    spark: SparkSession,
    landing: str,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping[str, str | bool] = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Enrich transactions with account, customer and product attributes, routing unmatched rows separately.

    Matched rows go to ``transactions_enriched``, the others to ``transactions_unmatched`` with the first failed
    lookup as their ``route``. The extracts under ``source`` are read once, when the job starts.
    """
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    transactions = (
        spark.readStream.schema(schemas.TRANSACTIONS_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(landing)
        .select(
            "txn_id",
            "account_id",
            "txn_date",
            "amount",
            (col("amount") > 0).alias("is_credit"),
        )
    )

    products = ref_data.where(col("ref_type") == "product").select(
        "ref_id", col("category").alias("product_category")
    )
    route = (
        when(col("ref_id").isNull(), "no_product")
        .when(col("customer_ref").isNull(), "no_customer")
        .otherwise("fact")
    )
    account_lookup = (
        accounts.join(products, col("product_id") == col("ref_id"), "left")
        .join(customers, "customer_id", "left")
        .withColumn("route", route)
        .select(
            "account_id",
            "customer_id",
            "product_category",
            "risk_rating",
            "customer_segment",
            "route",
        )
    )
    scratch_path = new_scratch_path(spark)
    account_lookup.write.parquet(scratch_path)
    account_lookup = spark.read.parquet(scratch_path)

    def route_batch(batch: DataFrame, batch_no: int) -> None:
        # This stream retains duplicates, which compress too well for adaptive query execution to detect the skew.
        # Salt the hot accounts instead. Sampling only affects partitioning, never which rows are output.
        hot_accounts = (
            batch.sample(0.01, seed=0)
            .freqItems(["account_id"], HOT_ACCOUNT_SHARE)
            .first()[0]
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_salts = when(
            col("account_id").isin(hot_accounts), num_partitions
        ).otherwise(1)
        salted_lookup = account_lookup.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        routed = (
            batch.withColumn("salt", spark_partition_id() % num_salts)
            .join(salted_lookup, ["account_id", "salt"], "left")
            .drop("salt")
            .fillna({"route": "no_account"})
            .persist()
        )
        try:
            matched = routed.where(col("route") == "fact")
            unmatched = routed.where(col("route") != "fact")
            unmatched.write.mode("overwrite").parquet(
                f"{target}/transactions_unmatched/batch_no={batch_no}"
            )
            matched.write.mode("overwrite").parquet(
                f"{target}/transactions_enriched/batch_no={batch_no}"
            )
        finally:
            routed.unpersist()

    query = (
        transactions.writeStream.foreachBatch(route_batch)
        .option("checkpointLocation", f"{target}/_checkpoints/transactions_enriched")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()

    output_schema = StructType(
        [*transactions.schema, *account_lookup.drop("account_id").schema]
    )
    batch_paths = list_committed_paths(
        spark, target + "/transactions_{enriched,unmatched}/batch_no=*"
    )
    return spark.read.schema(output_schema).parquet(*batch_paths)


def running_balance_stream(
    spark: SparkSession,
    landing: str,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping[str, str | bool] = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain a running balance per account. The balance is null for accounts missing from ``source``.

    A batch writes only the affected accounts, and a small batch reads little beyond them. Opening balances come from
    the latest extract at job start, which is copied and clustered by account whenever it has changed.
    """
    table = f"{target}/balances_current"
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    latest_date = accounts.agg(F.max("extract_date")).first()[0]
    opening_balances = accounts.where(col("extract_date") == latest_date).select(
        "account_id", "opening_balance"
    )
    checksum = opening_balances.agg(
        F.hex(bit_xor(xxhash64(*opening_balances.columns)))
    ).first()[0]
    snapshot_path = f"{target}/opening_balances/extract={latest_date}_{checksum}"
    if not list_committed_paths(spark, snapshot_path):
        write_clustered(opening_balances, snapshot_path, BALANCE_KEY)
    opening_balances = spark.read.schema(opening_balances.schema).parquet(snapshot_path)
    transactions = (
        spark.readStream.schema(schemas.TRANSACTIONS_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(landing)
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_timestamp", "amount", "ingested_at")
    )
    state_reader = spark.read.schema(f"{BALANCES_SCHEMA}, change_no bigint")

    def update_balances(batch: DataFrame, batch_no: int) -> None:
        new_transactions = keep_first_deliveries(
            batch, batch_no, f"{target}/transactions_applied", ["txn_id"]
        )
        account_ids = new_transactions.select("account_id").distinct()
        key_filter = build_key_filter(account_ids)
        stored = state_reader.parquet(
            *list_active_folders(spark, table, before=batch_no)
        ).where(key_filter)
        balances = (
            current_rows(
                stored.join(account_ids, "account_id", "left_semi"), BALANCE_KEY
            )
            .drop("balance")
            .union(
                new_transactions.select("account_id", lit(1), "amount", "txn_timestamp")
            )
            .groupBy("account_id")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                F.sum("net_amount").cast(MONEY_TYPE).alias("net_amount"),
                F.max("last_txn_timestamp").alias("last_txn_timestamp"),
            )
            .join(
                opening_balances.where(key_filter).join(
                    account_ids, "account_id", "left_semi"
                ),
                "account_id",
                "left",
            )
            .withColumn(
                "balance", (col("opening_balance") + col("net_amount")).cast(MONEY_TYPE)
            )
            .drop("opening_balance")
        )
        write_change_set(balances, table, BALANCE_KEY, batch_no)

    query = (
        transactions.writeStream.foreachBatch(update_balances)
        .option("checkpointLocation", f"{target}/_checkpoints/balances_current")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    return current_rows(
        state_reader.parquet(*list_active_folders(spark, table)), BALANCE_KEY
    )


def assign_alert_windows(alerts: DataFrame, window_kind: str) -> DataFrame:
    """Return one row per alert and matching ``window_kind`` window, with the alert's contribution to each metric."""
    return alerts.withColumn(
        "window", window("alert_date", WINDOW_DURATIONS[window_kind], "1 day")
    ).select(
        lit(window_kind).alias("window_kind"),
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "alert_type",
        lit(1).alias("alert_count"),
        coalesce("trigger_amount", lit(0)).alias("total_amount"),
        when(col("risk_score") > HIGH_RISK_SCORE, 1)
        .otherwise(0)
        .alias("high_score_count"),
    )


def alert_window_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    max_delay_hours: int = MAX_DELAY_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping[str, str | bool] = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Aggregate counts and amounts of newly raised alerts by type, over tumbling daily and sliding weekly windows.

    Alerts ingested more than ``max_delay_hours`` after they were raised go to ``alerts_too_late`` instead.
    Unlike a watermark, this cutoff does not depend on file processing order.
    A batch writes only the windows it updates.
    """
    table = f"{target}/alert_windows"
    raised_alerts = (
        spark.readStream.schema(schemas.ALERTS_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(landing)
        .where(col("updated_at") == col("alert_date"))
        .select(
            "alert_id",
            "alert_date",
            "alert_type",
            "trigger_amount",
            "risk_score",
            "ingested_at",
        )
        .withColumn(
            "is_late",
            col("ingested_at") - col("alert_date")
            > lit(timedelta(hours=max_delay_hours)),
        )
    )

    state_reader = spark.read.schema(f"{ALERT_WINDOWS_SCHEMA}, change_no bigint")

    def update_windows(batch: DataFrame, batch_no: int) -> None:
        alerts = keep_first_deliveries(
            batch, batch_no, f"{target}/alerts_raised", ["alert_id", "alert_date"]
        )
        alerts.where(col("is_late")).write.mode("overwrite").parquet(
            f"{target}/alerts_too_late/batch_no={batch_no}"
        )

        deltas = reduce(
            DataFrame.union,
            [
                assign_alert_windows(alerts.where(~col("is_late")), kind)
                for kind in WINDOW_DURATIONS
            ],
        )
        affected_windows = deltas.select(WINDOW_KEY).distinct()
        stored = state_reader.parquet(
            *list_active_folders(spark, table, before=batch_no)
        )
        totals = (
            current_rows(
                stored.join(affected_windows, WINDOW_KEY, "left_semi"), WINDOW_KEY
            )
            .unionByName(deltas)
            .groupBy("window_kind", "window_start", "window_end", "alert_type")
            .agg(
                F.sum("alert_count").alias("alert_count"),
                F.sum("total_amount").cast(MONEY_TYPE).alias("total_amount"),
                F.sum("high_score_count").alias("high_score_count"),
            )
        )
        write_change_set(totals, table, WINDOW_KEY, batch_no)

    query = (
        raised_alerts.writeStream.foreachBatch(update_windows)
        .option("checkpointLocation", f"{target}/_checkpoints/alert_windows")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    return current_rows(
        state_reader.parquet(*list_active_folders(spark, table)), WINDOW_KEY
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's sessions that are at most ``gap`` apart. A single interaction counts as a session.

    Sessions starting in the same ``gap``-sized time bucket always merge, so they are pre-aggregated. This limits
    skew: the window function sees at most one row per customer and bucket, regardless of interaction volume.
    """
    start = col("session_start")
    end = col("session_end")
    aggregations = [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.sum("interaction_count").alias("interaction_count"),
        F.sum("unresolved_count").alias("unresolved_count"),
        F.sum("sentiment_sum").cast("decimal(18,2)").alias("sentiment_sum"),
        F.sum("sentiment_count").alias("sentiment_count"),
    ]
    epoch_seconds = (start - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    customer_window = Window.partitionBy("customer_id").orderBy(start)
    max_previous_end = F.max(end).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(
            "customer_id", floor(epoch_seconds / int(gap.total_seconds())).alias("slot")
        )
        .agg(*aggregations)
        .withColumn("opens", when(start - max_previous_end <= lit(gap), 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )


def build_session_overlap_filter(new_sessions: DataFrame, gap: timedelta) -> Column:
    """Build a predicate for stored sessions that cover a date within ``gap`` of a new interaction.

    Only distinct dates are collected to the driver, so the calendar bounds their number.
    """
    start = col("session_start")
    days_df = new_sessions.select(
        explode(sequence(to_date(start - gap), to_date(start + gap))).alias("day")
    )
    days = {row.day for row in days_df.distinct().collect()}
    one_day = timedelta(days=1)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day for day in days if day + one_day not in days)
    return any_of(
        [
            (col("last_day") >= first) & (col("first_day") <= last)
            for first, last in zip(starts, ends)
        ]
    )


def interaction_session_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping[str, str | bool] = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Sessionize each customer's interactions. Late-arriving interactions are included and may merge two sessions.

    Sentiment is stored as a sum and a count so that stored sessions can be extended and merged. A batch reads only
    the dates and customers it can affect, and writes only the sessions it creates, extends or merges.
    """
    table = f"{target}/interaction_sessions"
    gap = timedelta(minutes=gap_minutes)
    interactions = (
        spark.readStream.schema(schemas.CRM_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(landing)
        .where(col("record_type") == "interaction")
        .select(
            "record_id",
            "customer_id",
            "record_ts",
            "resolved",
            "sentiment_score",
            "ingested_at",
        )
    )

    state_reader = spark.read.schema(
        f"{SESSIONS_SCHEMA}, first_day date, last_day date, is_deleted boolean, change_no bigint"
    )

    def update_sessions(batch: DataFrame, batch_no: int) -> None:
        new_sessions = keep_first_deliveries(
            batch, batch_no, f"{target}/interactions_seen", ["record_id"]
        ).select(
            "customer_id",
            col("record_ts").alias("session_start"),
            col("record_ts").alias("session_end"),
            lit(1).alias("interaction_count"),
            when(col("resolved"), 0).otherwise(1).alias("unresolved_count"),
            col("sentiment_score").alias("sentiment_sum"),
            col("sentiment_score").isNotNull().cast("int").alias("sentiment_count"),
        )
        customer_ids = new_sessions.select("customer_id").distinct()
        stored = state_reader.parquet(
            *list_active_folders(spark, table, before=batch_no)
        )
        stored = stored.where(
            build_session_overlap_filter(new_sessions, gap)
            & build_key_filter(customer_ids)
        )
        existing = current_rows(
            stored.join(customer_ids, "customer_id", "left_semi"), SESSION_KEY
        )
        merged = merge_sessions(
            existing.drop("first_day", "last_day").unionByName(new_sessions), gap
        )

        # Sessions only grow, so comparing counts detects changes. A session whose key disappears in a merge gets a
        # tombstone spanning its full date range, so a date filter that matches one version also matches later ones.
        new_count = col("interaction_count")
        old_count = col("old_count")
        changes = (
            merged.join(
                existing.select(*SESSION_KEY, "last_day", new_count.alias("old_count")),
                SESSION_KEY,
                "full",
            )
            .where(~new_count.eqNullSafe(old_count))
            .withColumn("first_day", to_date("session_start"))
            .withColumn("last_day", coalesce(to_date("session_end"), "last_day"))
            .withColumn("is_deleted", new_count.isNull())
            .drop("old_count")
        )
        write_change_set(changes, table, SESSION_KEY, batch_no, leading=["first_day"])

    query = (
        interactions.writeStream.foreachBatch(update_sessions)
        .option("checkpointLocation", f"{target}/_checkpoints/interaction_sessions")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    return (
        current_rows(
            state_reader.parquet(*list_active_folders(spark, table)), SESSION_KEY
        )
        .withColumn(
            "avg_sentiment",
            try_divide(col("sentiment_sum").cast("double"), "sentiment_count"),
        )
        .drop("sentiment_sum", "sentiment_count", "first_day", "last_day")
    )
