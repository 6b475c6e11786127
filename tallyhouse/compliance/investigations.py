"""AML investigation datasets: current alerts, alert trends, case links, suspicious amounts and transfer networks."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    lag,
    lit,
    make_ym_interval,
    row_number,
    sequence,
    size,
    sort_array,
    to_date,
    trunc,
    when,
    xxhash64,
)

from tallyhouse.operators.changes import (
    current_rows,
    list_active_folders,
    merge_number,
    write_change_set,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import list_committed_paths, new_scratch_path

ALERT_KEY = ["alert_id"]
INCREMENT_BOUNDARIES = (datetime(2024, 10, 1), datetime(2024, 12, 1))

# A case also covers alerts raised up to this many days before it was opened.
CASE_LOOKBACK_DAYS = 30

# Minimum transfer amount, in pounds, that links two accounts.
MIN_LINK_AMOUNT = Decimal(1_000)


def aml_alert_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    borders: Sequence[datetime] = INCREMENT_BOUNDARIES,
) -> DataFrame:
    """Upsert the alert feed into ``alerts_current``, in increments split by ingestion time at ``borders``.

    The version with the latest ``updated_at`` is kept, regardless of arrival order. Each merge writes only changed
    alerts, and an interrupted merge leaves the table unchanged. ``alert_increments`` stores a checksum for each
    merged ingestion date, so later runs process only the dates with new rows.
    """
    target = target or new_scratch_path(spark)
    table_path = f"{target}/alerts_current"
    merge_log_path = f"{target}/alert_increments"
    feed = (
        spark.read.schema(schemas.ALERTS_SCHEMA)
        .parquet(f"{source}/aml_alerts.parquet")
        .drop("rule_id", "trigger_details")
    )
    change_log_reader = spark.read.schema(
        f"{feed.drop('ingested_at').schema.toDDL()}, change_no bigint"
    )

    newest_first = Window.partitionBy("alert_id").orderBy(desc("updated_at"))
    version_hash = xxhash64("alert_id", "updated_at").cast("decimal(19,0)")
    for start, end in pairwise([datetime.min, *sorted(borders), datetime.max]):
        batch = (
            feed.where(
                col("ingested_at") >= lit(start.isoformat()).cast("timestamp_ntz")
            )
            .where(col("ingested_at") < lit(end.isoformat()).cast("timestamp_ntz"))
            .withColumn("day", to_date("ingested_at"))
        )
        # One checksum per day is small enough to collect. Collecting pins the input that is logged as merged.
        checksums = batch.groupBy("day").agg(F.sum(version_hash).alias("checksum"))
        merged_checksums = spark.read.schema(checksums.schema).parquet(
            *list_committed_paths(spark, merge_log_path)
        )
        pending_checksums = checksums.join(
            merged_checksums, checksums.columns, "left_anti"
        ).toArrow()
        if not pending_checksums.num_rows:
            continue
        increment = batch.where(
            col("day").isin(pending_checksums["day"].to_pylist())
        ).drop("ingested_at", "day")

        # Materialize the deduplicated increment so Spark knows it is small and can avoid shuffling the target table.
        scratch_path = new_scratch_path(spark)
        ranked = increment.withColumn("recency", row_number().over(newest_first))
        ranked.where(col("recency") == 1).drop("recency").write.parquet(scratch_path)
        latest_alerts = spark.read.schema(increment.schema).parquet(scratch_path)

        folders = list_active_folders(spark, table_path)
        stored_versions = (
            change_log_reader.parquet(*folders)
            .join(latest_alerts, "alert_id", "left_semi")
            .groupBy("alert_id")
            .agg(F.max("updated_at").alias("stored_at"))
        )
        is_newer = col("stored_at").isNull() | (col("updated_at") > col("stored_at"))
        upserts = (
            latest_alerts.join(stored_versions, "alert_id", "left")
            .where(is_newer)
            .drop("stored_at")
        )
        write_change_set(
            upserts,
            table_path,
            ALERT_KEY,
            merge_number(folders[-1]) + 1 if folders else 0,
        )
        spark.createDataFrame(pending_checksums, checksums.schema).coalesce(
            1
        ).write.mode("append").parquet(merge_log_path)
    return current_rows(
        change_log_reader.parquet(*list_active_folders(spark, table_path)), ALERT_KEY
    )


def alerts_quarter_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Count alerts by quarter and type, and rank the types by quarter-over-quarter change.

    Missing combinations of quarter and type get a count of zero.
    """
    counts = (
        spark.read.schema(schemas.ALERTS_SCHEMA)
        .parquet(f"{source}/aml_alerts.parquet")
        .withColumn(
            "recency",
            row_number().over(
                Window.partitionBy("alert_id").orderBy(desc("updated_at"))
            ),
        )
        .where(col("recency") == 1)
        .groupBy(
            trunc(to_date("alert_date"), "quarter").alias("quarter_start"), "alert_type"
        )
        .agg(count("*").alias("alert_count"))
    )
    # Materialize the counts because they are small and used three times.
    scratch_path = new_scratch_path(spark)
    counts.write.parquet(scratch_path)
    counts = spark.read.parquet(scratch_path)

    three_months = make_ym_interval(months=lit(3))
    quarters = counts.select(
        sequence(F.min("quarter_start"), F.max("quarter_start"), three_months)
    ).scalar()
    previous_count = lag("alert_count").over(
        Window.partitionBy("alert_type").orderBy("quarter_start")
    )
    count_change = col("count_change")
    rank = F.rank().over(
        Window.partitionBy("quarter_start").orderBy(count_change.desc())
    )
    return (
        counts.select("alert_type")
        .distinct()
        .withColumn("quarters", quarters)
        .select(explode("quarters").alias("quarter_start"), "alert_type")
        .join(counts, ["quarter_start", "alert_type"], "left")
        .fillna({"alert_count": 0})
        .withColumn("previous_count", previous_count)
        .withColumn("count_change", col("alert_count") - col("previous_count"))
        .withColumn("driver_rank", when(count_change.isNotNull(), rank))
    )


def aml_case_alert_link(spark: SparkSession, source: str) -> DataFrame:
    """Link each case to its customer's alerts, from the lookback start until it closed, and sum their amounts.

    Cases are joined to distinct alert dates first, so the join to individual alerts produces only matching pairs.
    """
    cases = (
        spark.read.schema(schemas.RISK_SCHEMA)
        .parquet(f"{source}/risk_records.parquet")
        .where(col("record_type") == "aml_case")
        .withColumnsRenamed({"record_id": "case_id", "record_date": "opened_date"})
    )
    alerts = (
        spark.read.schema(schemas.ALERTS_SCHEMA)
        .parquet(f"{source}/aml_alerts.parquet")
        .withColumn(
            "recency",
            row_number().over(
                Window.partitionBy("alert_id").orderBy(desc("updated_at"))
            ),
        )
        .where(col("recency") == 1)
        .select(
            "alert_id",
            "customer_id",
            to_date("alert_date").alias("alert_day"),
            "trigger_amount",
        )
    )

    alert_day = col("alert_day")
    case_alerts = (
        cases.join(alerts.select("customer_id", alert_day).distinct(), "customer_id")
        .where(
            alert_day.between(
                date_sub("opened_date", CASE_LOOKBACK_DAYS),
                coalesce("closed_date", alert_day),
            )
        )
        .join(alerts, ["customer_id", "alert_day"])
        .groupBy("case_id")
        .agg(
            sort_array(collect_list("alert_id")).alias("ids"),
            F.sum("trigger_amount").alias("amount"),
        )
    )
    alert_ids = coalesce("ids", array())
    return cases.join(case_alerts, "case_id", "left").select(
        "case_id",
        "customer_id",
        "opened_date",
        alert_ids.alias("linked_alerts"),
        size(alert_ids).cast("bigint").alias("alert_count"),
        coalesce("amount", lit(0)).cast(MONEY_TYPE).alias("total_suspicious_amount"),
    )


def aml_suspicious_amounts(
    spark: SparkSession, source: str, days: int = 3
) -> DataFrame:
    """Sum the absolute transaction amounts within ``days`` of any alert, per customer and alert month.

    Both sides are aggregated to daily grain before the join, so a transaction counts once per alert month.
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
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )
    daily_alerts = (
        spark.read.schema(schemas.ALERTS_SCHEMA)
        .parquet(f"{source}/aml_alerts.parquet")
        .withColumn(
            "recency",
            row_number().over(
                Window.partitionBy("alert_id").orderBy(desc("updated_at"))
            ),
        )
        .where(col("recency") == 1)
        .groupBy("customer_id", to_date("alert_date").alias("day"))
        .agg(count("*").alias("alert_count"))
        .withColumn("report_month", trunc("day", "month"))
    )

    group_keys = ["report_month", "customer_id"]
    date_range = sequence(date_sub("day", days), date_add("day", days))
    alert_window_dates = daily_alerts.select(
        *group_keys, explode(date_range).alias("txn_date")
    ).distinct()
    daily_totals = (
        transactions.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id", "txn_date")
        .agg(count("*").alias("txn_count"), F.sum(F.abs("amount")).alias("amount"))
        .join(alert_window_dates, ["customer_id", "txn_date"])
    )
    return (
        daily_alerts.unionByName(daily_totals, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("amount").cast(MONEY_TYPE).alias("suspicious_amount"),
        )
        .fillna(0, ["txn_count", "suspicious_amount"])
    )


def aml_transfer_networks(
    spark: SparkSession, source: str, min_amount: Decimal = MIN_LINK_AMOUNT
) -> DataFrame:
    """Group accounts into networks linked by large internal transfers, and count alerted customers per network."""
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    alerts = spark.read.schema(schemas.ALERTS_SCHEMA).parquet(
        f"{source}/aml_alerts.parquet"
    )
    bank_detail_cols = ["account_number", "sort_code"]
    transfers = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where((col("status") == "completed") & (col("amount") <= -min_amount))
        .select("account_id", "counterparty_account", "counterparty_sort_code")
        .toDF("account_id", *bank_detail_cols)
        .distinct()
    )

    # Many accounts can share the same bank details by mistake. Linking them and their payers to the lowest
    # account_id with those details gives the same connected components as adding an edge for every pair.
    payees = accounts.groupBy(bank_detail_cols).agg(
        F.min("account_id").alias("payee_id")
    )
    payers = transfers.join(accounts, "account_id", "left_semi").join(
        payees.hint("rebalance"), bank_detail_cols
    )
    payee_accounts = accounts.join(
        payers.drop("account_id").distinct().hint("rebalance"), bank_detail_cols
    )
    edges = payers.select("account_id", "payee_id").union(
        payee_accounts.select("account_id", "payee_id")
    )

    members = (
        connected_components(edges)
        .toDF("account_id", "network_id")
        .join(accounts, "account_id")
    )
    alerted_customers = (
        alerts.select("customer_id").distinct().withColumn("is_alerted", lit(True))
    )
    networks = (
        members.groupBy("network_id", "customer_id")
        .count()
        .join(alerted_customers.hint("rebalance"), "customer_id", "left")
        .groupBy("network_id")
        .agg(
            F.sum("count").alias("network_size"),
            count("is_alerted").alias("alerted_customers"),
        )
    )
    return members.join(networks.hint("rebalance"), "network_id").select(
        "account_id", "customer_id", "network_id", "network_size", "alerted_customers"
    )
