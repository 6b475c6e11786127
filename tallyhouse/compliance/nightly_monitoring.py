"""Incremental transaction monitoring. Raises the same alerts as a full run from each night's new transactions.

Each account has a profile that summarizes its history: its activity periods with their totals, and its largest
unflagged amount. The totals give the customer mean, and every period after the first is a reactivation.
Historical transactions are reprocessed in only two cases:

- Structuring and rapid movement need the candidates (``is_notable``: large enough for either rule) around a new one.
- An account is fully re-evaluated if its owner changed, or the customer mean fell enough to flag an earlier amount.

Each batch writes state only to its own ``night`` partitions, reads earlier ones, and writes its commit marker last.
"""

from datetime import date, timedelta
from math import ceil
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    equal_null,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tallyhouse.compliance import monitoring
from tallyhouse.compliance.monitoring import DEFAULT_THRESHOLDS, Thresholds
from tallyhouse.defaults import BATCH_DATE
from tallyhouse.operators.changes import (
    current_rows,
    list_active_folders,
    write_change_set,
)
from tallyhouse.operators.clustering import build_key_filter, write_clustered
from tallyhouse.sources import schemas
from tallyhouse.sources.marks import select_incremental_rows
from tallyhouse.storage import list_committed_paths, new_scratch_path, materialize

TOTAL_TYPE = "decimal(28,2)"
ACTIVITY_PERIOD_FIELDS = [
    "first_day",
    "last_day",
    "day_amount",
    "txn_count",
    "turnover",
]
MOVEMENT_SCHEMA = """
    txn_id bigint, account_id bigint, txn_date date, txn_timestamp timestamp_ntz, amount decimal(15,2),
    is_notable boolean"""
PROFILE_SCHEMA = f"""
    account_id bigint, last_owner bigint, largest_unflagged decimal(15,2),
    spells array<struct<first_day date, last_day date, day_amount {TOTAL_TYPE}, txn_count bigint, turnover {TOTAL_TYPE}>>,
    change_no bigint"""


def is_large_amount(abs_amount: Column, thresholds: Thresholds) -> Column:
    """Check whether an amount is large for the row's profile. Always false for accounts without an owner."""
    over_threshold, over_mean = monitoring.build_large_amount_conditions(
        abs_amount, thresholds
    )
    return (
        col("customer_id").isNotNull()
        & abs_amount.isNotNull()
        & (over_threshold | over_mean)
    )


def get_affected_accounts(
    profiles: DataFrame, new_txns: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return the profiles of accounts with new transactions or a new owner, and of their customers' other accounts.

    ``is_watched`` marks customers who have a new candidate transaction, or who gained or lost an account.
    """
    was_transferred = col("was_transferred")
    has_candidate = col("has_notable")
    accounts = (
        profiles.join(
            new_txns.groupBy("account_id").agg(
                F.max("is_notable").alias("has_notable")
            ),
            "account_id",
            "full",
        )
        .join(owners, "account_id", "left")
        .withColumn(
            "was_transferred",
            col("spells").isNotNull() & ~equal_null("last_owner", "customer_id"),
        )
    )
    has_changed = was_transferred | has_candidate.isNotNull()
    affected_customers = (
        accounts.where(has_changed)
        .withColumn("customer_id", explode(array("last_owner", "customer_id")))
        .groupBy("customer_id")
        .agg(F.max(was_transferred | has_candidate).alias("is_watched"))
    )
    accounts_with_flags = accounts.join(
        affected_customers.hint("rebalance"), "customer_id", "left"
    )
    return accounts_with_flags.where(has_changed | col("is_watched").isNotNull()).drop(
        "last_owner", "has_notable"
    )


def extend_activity_periods(
    profiles: DataFrame, new_txns: DataFrame, dormant_days: int
) -> DataFrame:
    """Merge new transactions into each account's activity periods (``spells``), ``txn_count`` and ``turnover``.

    A gap of at least ``dormant_days`` ends a period, and ``day_amount`` is the turnover on its first day. A
    late-arriving transaction may start a period or merge two. Daily aggregation bounds the window partition size.
    """
    abs_amount = F.abs("amount")
    agg_exprs = [
        F.max("last_day").alias("last_day"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("turnover").cast(TOTAL_TYPE).alias("turnover"),
    ]
    account_window = Window.partitionBy("account_id").orderBy("first_day")
    gap_days = datediff(
        "first_day",
        F.max("last_day").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    return (
        profiles.select("account_id", inline("spells"))
        .union(
            new_txns.select(
                "account_id", "txn_date", "txn_date", abs_amount, lit(1), abs_amount
            )
        )
        .groupBy("account_id", "first_day")
        .agg(F.sum("day_amount").cast(TOTAL_TYPE).alias("day_amount"), *agg_exprs)
        .withColumn("opens", when(gap_days < dormant_days, 0).otherwise(1))
        .withColumn("spell_no", F.sum("opens").over(account_window))
        .groupBy("account_id", "spell_no")
        .agg(
            F.min("first_day").alias("first_day"),
            min_by("day_amount", "first_day").alias("day_amount"),
            *agg_exprs,
        )
        .groupBy("account_id")
        .agg(
            sort_array(collect_list(struct(*ACTIVITY_PERIOD_FIELDS))).alias("spells"),
            *agg_exprs[1:],
        )
    )


def update_profiles(
    affected_accounts: DataFrame, new_txns: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the affected accounts with updated activity periods, customer totals and a ``needs_review`` flag."""
    accounts = affected_accounts.drop("spells").join(
        extend_activity_periods(affected_accounts, new_txns, thresholds.dormant_days),
        "account_id",
    )
    customer_totals = accounts.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in ("txn_count", "turnover")]
    )
    return (
        accounts.drop("txn_count", "turnover")
        .join(customer_totals.hint("rebalance"), "customer_id", "left")
        .withColumn(
            "needs_review",
            col("was_transferred")
            | is_large_amount(col("largest_unflagged"), thresholds),
        )
    )


def is_on_or_before(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp column is on or before ``day``, in a form that allows predicate pushdown."""
    return col(timestamp_col) < lit(day + timedelta(days=1)).cast("timestamp_ntz")


def get_lookback_movements(
    prior_txns: DataFrame, new_txns: DataFrame, thresholds: Thresholds
) -> tuple[DataFrame, DataFrame]:
    """Return prior candidates that could share an alert with a new one, by date and by timestamp respectively.

    A window truncated at the start of this range contains no new transactions, so its alert is already stored.
    """
    date_bounds = [
        agg_fn(day)
        for day in ("txn_date", to_date("txn_timestamp"))
        for agg_fn in (F.min, F.max)
    ]
    min_date, max_date, min_ts_date, max_ts_date = new_txns.agg(*date_bounds).first()
    if min_date is None:
        return prior_txns.limit(0), prior_txns.limit(0)
    structuring_window = timedelta(thresholds.structuring_days - 1)
    rapid_window = timedelta(ceil(thresholds.rapid_hours / 24))
    is_too_early = is_on_or_before(
        "txn_timestamp", min_ts_date - rapid_window - timedelta(days=1)
    )
    return (
        prior_txns.where(
            col("txn_date").between(
                min_date - structuring_window, max_date + structuring_window
            )
        ),
        prior_txns.where(
            ~is_too_early & is_on_or_before("txn_timestamp", max_ts_date + rapid_window)
        ),
    )


def monitor_movements(
    new_txns: DataFrame,
    prior_txns: DataFrame,
    profiles: DataFrame,
    owners: DataFrame,
    thresholds: Thresholds,
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts and updated profiles for the new transactions and current owners. Alerts may already exist."""
    abs_amount = F.abs("amount")
    profiles = materialize(
        update_profiles(
            materialize(get_affected_accounts(profiles, new_txns, owners)),
            new_txns,
            thresholds,
        )
    )

    review_accounts = materialize(
        profiles.where(col("needs_review")).select("account_id")
    )
    review_txns = prior_txns.where(build_key_filter(review_accounts)).join(
        review_accounts, "account_id", "left_semi"
    )
    evaluated_txns = (
        new_txns.unionByName(review_txns)
        .join(profiles, "account_id")
        .withColumn("is_large", is_large_amount(abs_amount, thresholds))
    )
    # Materialize first: Spark only splits skewed partitions in this join if no groupBy reuses its partitioning.
    evaluated_txns = materialize(
        evaluated_txns.select(
            "account_id", "customer_id", "txn_date", "amount", "is_large"
        )
    )
    max_unflagged = (
        evaluated_txns.where(~col("is_large"))
        .groupBy("account_id")
        .agg(F.max(abs_amount).alias("largest_judged"))
    )
    updated_max = greatest(
        when(~col("needs_review"), col("largest_unflagged")), "largest_judged"
    )
    updated_profiles = profiles.join(max_unflagged, "account_id", "left").select(
        "account_id",
        col("customer_id").alias("last_owner"),
        updated_max.alias("largest_unflagged"),
        "spells",
    )

    # After an ownership change, transactions of any age can form new matches, so the lookback limit does not apply.
    new_candidates = new_txns.where(col("is_notable"))
    structuring_history = rapid_history = prior_txns.where(col("is_notable"))
    if profiles.where(col("was_transferred")).isEmpty():
        structuring_history, rapid_history = get_lookback_movements(
            structuring_history, new_candidates, thresholds
        )
    monitored_accounts = profiles.where(col("is_watched")).select(
        "account_id", "customer_id"
    )
    reactivation_periods = inline(F.slice("spells", 2, size("spells")))
    reactivations = profiles.dropna(subset="customer_id").select(
        "customer_id", reactivation_periods
    )
    alerts = monitoring.build_alerts(
        evaluated_txns.where(col("is_large")),
        monitoring.detect_structuring(
            new_candidates.union(structuring_history), monitored_accounts, thresholds
        ),
        monitoring.rapid_movement(
            new_candidates.union(rapid_history), monitored_accounts, thresholds
        ),
        reactivations.withColumnRenamed("first_day", "reactivation_date"),
    )
    return alerts, updated_profiles


def monitor_batch(
    spark: SparkSession,
    source: str,
    target: str,
    batch_date: date = BATCH_DATE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Process data ingested since the last batch, up to ``batch_date``, and append alerts to ``monitoring_alerts``.

    A batch can be rerun after a failure or a partial delivery. State is kept separately for each set of
    thresholds, so the first batch with new thresholds processes the full history.
    """
    state_prefix = f"{target}/monitoring_{crc32(repr(thresholds).encode()):08x}"
    committed_paths = list_committed_paths(spark, f"{state_prefix}_nights/night=*")
    batch_number = len(committed_paths)
    last_batch_date = (
        spark.read.parquet(committed_paths[-1]).first().batch_date
        if committed_paths
        else batch_date
    )
    if batch_date < last_batch_date:
        raise ValueError(
            f"the batch of {last_batch_date} has been monitored, so that of {batch_date} comes too late"
        )

    def get_partition_path(table: str, number: int = batch_number) -> str:
        return f"{state_prefix}_{table}/night={number:08d}"

    is_ingested = is_on_or_before("ingested_at", batch_date)
    accounts = (
        spark.read.schema(schemas.ACCOUNTS_SCHEMA)
        .parquet(f"{source}/bank_accounts.parquet")
        .where(is_ingested)
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )
    prior_txns = spark.read.schema(MOVEMENT_SCHEMA).parquet(
        *[get_partition_path("movements", number) for number in range(batch_number)]
    )
    profile_log = spark.read.schema(PROFILE_SCHEMA).parquet(
        *list_active_folders(spark, f"{state_prefix}_profiles", before=batch_number)
    )

    increment = select_incremental_rows(
        transactions.where(is_ingested & (col("status") == "completed")),
        is_on_or_before("ingested_at", last_batch_date),
        prior_txns.select("txn_id"),
        get_partition_path("checksums"),
        get_partition_path("checksums", batch_number - 1) if committed_paths else None,
    )
    min_candidate_amount = min(
        thresholds.structuring_amount, thresholds.rapid_amount * thresholds.rapid_share
    )
    increment = (
        increment.withColumn("is_notable", F.abs("amount") >= min_candidate_amount)
        .select(prior_txns.columns)
        .distinct()
    )
    write_clustered(
        increment,
        get_partition_path("movements"),
        ["is_notable", "account_id", "txn_id"],
    )

    new_txns = spark.read.schema(MOVEMENT_SCHEMA).parquet(
        get_partition_path("movements")
    )
    owners = accounts.select("account_id", "customer_id")
    alerts, updated_profiles = monitor_movements(
        new_txns,
        prior_txns,
        current_rows(profile_log, ["account_id"]),
        owners,
        thresholds,
    )
    all_alerts = monitoring.append_new_alerts(alerts, f"{target}/monitoring_alerts")
    write_change_set(
        updated_profiles, f"{state_prefix}_profiles", ["account_id"], batch_number
    )
    commit_marker = spark.range(1, numPartitions=1).select(
        lit(batch_date).alias("batch_date")
    )
    commit_marker.write.mode("overwrite").parquet(get_partition_path("nights"))
    return all_alerts


def aml_nightly_monitoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_date: date = BATCH_DATE,
    nights: int = 3,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run ``nights`` consecutive batches ending on ``batch_date``. Later batches do not update existing alerts."""
    target = target or new_scratch_path(spark)
    for days_before in range(nights - 1, 0, -1):
        monitor_batch(
            spark, source, target, batch_date - timedelta(days_before), thresholds
        )
    return monitor_batch(spark, source, target, batch_date, thresholds)
