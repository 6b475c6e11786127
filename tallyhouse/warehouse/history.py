"""Change detection and SCD Type 2 history for customers and accounts, built from full extracts.

An extract holds at most one row per key, so the number of extracts bounds the size of every window partition.
There is at most one extract per day, which makes the extract dates safe to collect to the driver. Tracked
columns are compared as structs, so the comparison is null-safe.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.conventions import month_key
from tallyhouse.operators.clustering import write_clustered
from tallyhouse.operators.ordered import add_row_numbers, add_running_aggregates
from tallyhouse.sources import schemas
from tallyhouse.storage import list_committed_paths, new_scratch_path
from tallyhouse.warehouse.facts import TRANSACTION_SORT_COLUMNS

# A change in one of these columns creates a new version of the customer or account.
CUSTOMER_TRACKED_COLUMNS = ("full_name", "kyc_status", "risk_rating")
ACCOUNT_TRACKED_COLUMNS = ("status", "credit_limit")

CUSTOMER_HISTORY_SCHEMA = """
    customer_key bigint, customer_id bigint, version_no int, full_name string, kyc_status string, risk_rating string,
    email string, customer_segment string, effective_from date, effective_to date, is_current boolean"""
ACCOUNT_HISTORY_SCHEMA = """
    account_key bigint, account_id bigint, version_no int, status string, credit_limit decimal(15,2),
    customer_id bigint, product_code string, effective_from date, effective_to date, is_current boolean"""
KEY_MAP_SCHEMA = (
    "entity string, natural_id bigint, first_seen date, surrogate_key bigint"
)


def customer_change_detect(spark: SparkSession, source: str) -> DataFrame:
    """Classify each customer as new, changed, unchanged or deleted between consecutive extracts."""
    extracts = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    dates = sorted(
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    )
    date_pairs = spark.createDataFrame(
        pa.table({"earlier": dates[:-1], "later": dates[1:]}),
        "earlier date, later date",
    )

    tracked_values = extracts.select(
        "customer_id", "extract_date", struct(*CUSTOMER_TRACKED_COLUMNS)
    )
    previous = tracked_values.toDF("customer_id", "earlier", "before").join(
        date_pairs, "earlier"
    )
    current = tracked_values.toDF("customer_id", "later", "after").join(
        date_pairs, "later"
    )

    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "new")
        .when(after.isNull(), "deleted")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("changed")
    )
    in_both = before.isNotNull() & after.isNotNull()
    changed_columns = [
        when(in_both & ~before[name].eqNullSafe(after[name]), name)
        for name in CUSTOMER_TRACKED_COLUMNS
    ]
    return previous.join(current, ["customer_id", "earlier", "later"], "full").select(
        col("later").alias("extract_date"),
        "customer_id",
        col("earlier").alias("previous_extract_date"),
        change_type.alias("change_type"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
    )


def merge_customer_extract(
    history: DataFrame, extract: DataFrame, extract_date: date
) -> DataFrame:
    """Merge one extract into the SCD2 history, preserving existing surrogate keys and continuing their sequence."""
    tracked_values = struct(*CUSTOMER_TRACKED_COLUMNS)

    # Expire the current version if the customer is missing or changed. Otherwise update its untracked (Type 1) columns.
    incoming = extract.select(
        "customer_id",
        tracked_values.alias("new_tracked"),
        col("email").alias("new_email"),
        col("customer_segment").alias("new_segment"),
    )
    is_unchanged = tracked_values.eqNullSafe(col("new_tracked"))
    updated_versions = (
        history.where(col("is_current"))
        .join(incoming, "customer_id", "left")
        .withColumns(
            {
                "email": when(is_unchanged, col("new_email")).otherwise(col("email")),
                "customer_segment": when(is_unchanged, col("new_segment")).otherwise(
                    col("customer_segment")
                ),
                "effective_to": when(~is_unchanged, extract_date),
                "is_current": is_unchanged,
            }
        )
        .select(*history.columns)
    )

    # Insert a version for each new, returning or changed customer. The first version is backdated to the
    # onboarding date, so that facts older than the first extract still match a version.
    existing_customers = history.groupBy("customer_id").agg(
        F.max("version_no").alias("last_version"),
        F.max(when(col("is_current"), tracked_values)).alias("open_tracked"),
    )
    backdated_start = when(
        col("last_version").isNull(), least(lit(extract_date), "onboarded_date")
    )
    new_versions = (
        extract.join(existing_customers, "customer_id", "left")
        .where(~tracked_values.eqNullSafe(col("open_tracked")))
        .select(
            "customer_id",
            (coalesce("last_version", lit(0)) + 1).alias("version_no"),
            *CUSTOMER_TRACKED_COLUMNS,
            "email",
            "customer_segment",
            backdated_start.otherwise(extract_date).alias("effective_from"),
            lit(None).cast("date").alias("effective_to"),
            lit(True).alias("is_current"),
        )
    )
    max_key = history.agg(F.max("customer_key")).first()[0] or 0
    inserts = add_row_numbers(
        new_versions, ["customer_id"], "customer_key", after=max_key
    )
    return (
        history.where(~col("is_current"))
        .unionByName(updated_versions)
        .unionByName(inserts)
    )


def dim_customer_scd2(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally merge unprocessed customer extracts into the stored SCD2 history, oldest first.

    Every merge writes a new snapshot, named after its extract date. The latest committed snapshot is the dimension,
    so an interrupted merge leaves the previous one readable and an extract is never merged twice.
    """
    target = target or new_scratch_path(spark)
    table = f"{target}/dim_customer_history"
    extracts = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )

    snapshots = list_committed_paths(spark, f"{table}/snapshot=*")
    history = spark.read.schema(CUSTOMER_HISTORY_SCHEMA).parquet(*snapshots[-1:])
    if snapshots:
        extracts = extracts.where(
            col("extract_date")
            > date.fromisoformat(snapshots[-1].rpartition("=")[2][:10])
        )

    for extract_date in sorted(
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    ):
        merged = merge_customer_extract(
            history, extracts.where(col("extract_date") == extract_date), extract_date
        )
        merged.write.mode("overwrite").parquet(f"{table}/snapshot={extract_date}")
        history = spark.read.schema(CUSTOMER_HISTORY_SCHEMA).parquet(
            f"{table}/snapshot={extract_date}"
        )
    return history


def build_scd2_versions(
    extracts: DataFrame,
    natural_key: str,
    tracked_columns: Sequence[str],
    untracked_columns: Sequence[str],
    start_column: str,
) -> DataFrame:
    """Build one SCD2 version per run of consecutive extracts that contain a key with the same tracked values.

    ``effective_to`` is exclusive and is the first extract date after the run. ``untracked_columns`` come from the
    run's last extract. The first version is backdated to ``start_column``. All extracts are processed in one shuffle.
    """
    dates = sorted(
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    )
    date_pairs = extracts.sparkSession.createDataFrame(
        pa.table({"extract_date": dates[:-1], "next_extract": dates[1:]}),
        "extract_date date, next_extract date",
    )
    key_window = Window.partitionBy(natural_key).orderBy("extract_date")
    tracked_values = struct(*tracked_columns)
    in_previous_extract = lag("next_extract").over(key_window) == col("extract_date")
    is_unchanged = in_previous_extract & lag(tracked_values).over(
        key_window
    ).eqNullSafe(tracked_values)
    effective_from = least(
        "extract_date", when(col("version_no") == 1, col(start_column))
    )
    return (
        extracts.join(date_pairs, "extract_date", "left")
        .withColumn("opens", when(is_unchanged, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens").over(key_window).cast("int"))
        .groupBy(natural_key, "version_no", *tracked_columns)
        .agg(
            *(max_by(name, "extract_date").alias(name) for name in untracked_columns),
            min_by(effective_from, "extract_date").alias("effective_from"),
            max_by("next_extract", "extract_date").alias("effective_to"),
        )
        .withColumn("is_current", col("effective_to").isNull())
    )


def check_no_overlapping_versions(versions: DataFrame, key: str) -> None:
    """Raise ValueError if any versions of a key overlap, which includes having more than one current version."""
    key_window = Window.partitionBy(key).orderBy("effective_from")
    next_start = col("next_start")
    effective_to = col("effective_to")
    overlapping_row = (
        versions.withColumn("next_start", lead("effective_from").over(key_window))
        .where(
            next_start.isNotNull()
            & (effective_to.isNull() | (effective_to > next_start))
        )
        .select(key)
        .first()
    )
    if overlapping_row:
        raise ValueError(f"the versions of {key} {overlapping_row[key]} overlap")


def write_history_snapshot(
    versions: DataFrame, table: str, schema: str, latest_extract_date: date | None
) -> DataFrame:
    """Write the versions as a new history snapshot, preserving existing surrogate keys and continuing their sequence.

    The first two columns of ``schema`` are the surrogate key and natural key. Nothing is written if versions overlap.
    A snapshot is named after its latest extract date, with a numeric suffix if that extract was already merged.
    """
    spark = versions.sparkSession
    snapshots = list_committed_paths(spark, f"{table}/snapshot=*")
    existing = spark.read.schema(schema).parquet(*snapshots[-1:])
    surrogate_key, natural_key = existing.columns[:2]
    version_keys = [natural_key, "version_no"]

    snapshot_id = str(latest_extract_date or date.min)
    if snapshots:
        max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
        inserts = add_row_numbers(
            versions.join(existing, version_keys, "left_anti"),
            version_keys,
            surrogate_key,
            after=max_key,
        )
        history = versions.join(
            existing.select(surrogate_key, *version_keys), version_keys
        ).unionByName(inserts)
        previous_date, _, suffix = snapshots[-1].rpartition("=")[2].partition("_")
        snapshot_id = (
            snapshot_id
            if snapshot_id > previous_date
            else f"{previous_date}_{int(suffix or 0) + 1:06d}"
        )
    else:
        history = add_row_numbers(versions, version_keys, surrogate_key)
    check_no_overlapping_versions(history, natural_key)
    history.select(existing.columns).write.mode("overwrite").parquet(
        f"{table}/snapshot={snapshot_id}"
    )
    return spark.read.schema(schema).parquet(f"{table}/snapshot={snapshot_id}")


def refresh_customer_history(extracts: DataFrame, target: str) -> DataFrame:
    """Fully refresh the stored customer history from all extracts, picking up any changes to older ones."""
    versions = build_scd2_versions(
        extracts,
        "customer_id",
        CUSTOMER_TRACKED_COLUMNS,
        ["email", "customer_segment"],
        "onboarded_date",
    )
    latest_extract_date = extracts.agg(F.max("extract_date")).first()[0]
    return write_history_snapshot(
        versions,
        f"{target}/dim_customer_history",
        CUSTOMER_HISTORY_SCHEMA,
        latest_extract_date,
    )


def refresh_account_history(
    extracts: DataFrame, reference_data: DataFrame, target: str
) -> DataFrame:
    """Fully refresh the stored account history from all extracts, picking up any changes to older ones."""
    products = (
        reference_data.where(col("ref_type") == "product")
        .select("ref_id", "code")
        .toDF("product_id", "product_code")
    )
    versions = build_scd2_versions(
        extracts,
        "account_id",
        ACCOUNT_TRACKED_COLUMNS,
        ["customer_id", "product_id"],
        "opened_date",
    )
    latest_extract_date = extracts.agg(F.max("extract_date")).first()[0]
    enriched = versions.join(products, "product_id", "left")
    return write_history_snapshot(
        enriched,
        f"{target}/dim_account_history",
        ACCOUNT_HISTORY_SCHEMA,
        latest_extract_date,
    )


def dim_account_scd2(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the SCD2 account history from all stored extracts, preserving existing surrogate keys."""
    extracts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    return refresh_account_history(
        extracts, reference_data, target or new_scratch_path(spark)
    )


def check_version_keys(fact: DataFrame, history: DataFrame, key: str) -> None:
    """Raise ValueError unless each non-null fact key matches exactly one version, valid on all its transaction dates."""
    date_ranges = (
        fact.dropna(subset=key)
        .groupBy(key)
        .agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    )
    is_expired = coalesce(col("effective_to") <= col("last"), lit(False))
    is_effective = (col("effective_from") <= col("first")) & ~is_expired
    invalid_row = (
        date_ranges.join(history, key, "left")
        .groupBy(key)
        .agg(((count("*") == 1) & (count_if(is_effective) == 1)).alias("is_sound"))
        .where(~col("is_sound"))
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"{key} {invalid_row[key]} does not find exactly one valid version"
        )


def fact_transactions_versioned(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write both SCD2 histories and a transaction fact table with point-in-time account and customer keys.

    Reports on this star schema show each transaction under the customer's risk rating at the time. The customer is
    the owner in the matched account version. Transactions with no valid version are kept, with null dimension columns.
    """
    target = target or new_scratch_path(spark)
    account_extracts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    customer_extracts = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .select("txn_id", "txn_date", "amount", "account_id")
        .distinct()
    )
    accounts = refresh_account_history(account_extracts, reference_data, target)
    customers = refresh_customer_history(customer_extracts, target)

    def is_effective_on_txn_date(alias: str) -> Column:
        txn_date = col("txn_date")
        effective_to = col(f"{alias}.effective_to")
        return (txn_date >= col(f"{alias}.effective_from")) & (
            effective_to.isNull() | (txn_date < effective_to)
        )

    account_matches = col("txn.account_id") == col("account.account_id")
    owner_matches = col("account.customer_id") == col("owner.customer_id")
    fact = (
        transactions.alias("txn")
        .join(
            accounts.alias("account"),
            account_matches & is_effective_on_txn_date("account"),
            "left",
        )
        .join(
            customers.alias("owner"),
            owner_matches & is_effective_on_txn_date("owner"),
            "left",
        )
        .select(
            "txn.*",
            "account_key",
            col("account.version_no").alias("account_version_no"),
            col("account.status").alias("account_status"),
            "product_code",
            "account.customer_id",
            "customer_key",
            col("owner.version_no").alias("customer_version_no"),
            "kyc_status",
            "risk_rating",
            month_key("txn_date").alias("month_key"),
        )
    )
    write_clustered(
        fact,
        f"{target}/fact_transactions_versioned",
        TRANSACTION_SORT_COLUMNS,
        partition_by=["month_key"],
    )

    stored_fact = (
        spark.read.schema(fact.schema)
        .parquet(f"{target}/fact_transactions_versioned")
        .drop("month_key")
    )
    check_version_keys(stored_fact, accounts, "account_key")
    check_version_keys(stored_fact, customers, "customer_key")
    return stored_fact


def fact_asof_account(spark: SparkSession, source: str) -> DataFrame:
    """Join each transaction to its account's status and credit limit as of that date, or nulls if no version matches."""
    extracts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )
    # The versions are already partitioned by account, but Spark splits a skewed join key only if they are reshuffled.
    versions = build_scd2_versions(
        extracts, "account_id", ACCOUNT_TRACKED_COLUMNS, [], "opened_date"
    )
    versions = versions.withColumnRenamed("account_id", "version_of").hint("rebalance")
    join_condition = (
        (col("account_id") == col("version_of"))
        & (col("txn_date") >= col("effective_from"))
        & (col("effective_to").isNull() | (col("txn_date") < col("effective_to")))
    )
    return transactions.join(versions, join_condition, "left").select(
        *transactions.columns,
        "version_no",
        "effective_from",
        col("status").alias("account_status"),
        "credit_limit",
    )


def surrogate_key_assign(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign gapless sequential surrogate keys to customers and accounts, for consumers that cannot use hashed keys.

    The stored key map is updated in two batches: first the older extracts, then the latest one.
    Each batch has its own partition, which is ignored until committed, so no key is ever changed or skipped.
    """
    target = target or new_scratch_path(spark)
    table = f"{target}/key_map"
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    natural_keys = (
        customers.select(lit("customer"), "customer_id", "extract_date")
        .union(accounts.select(lit("account"), "account_id", "extract_date"))
        .toDF("entity", "natural_id", "extract_date")
    )
    is_latest = (
        col("extract_date") == natural_keys.select(F.max("extract_date")).scalar()
    )

    for batch in (natural_keys.where(~is_latest), natural_keys.where(is_latest)):
        committed_paths = list_committed_paths(spark, f"{table}/extension=*")
        key_map = spark.read.schema(KEY_MAP_SCHEMA).parquet(*committed_paths)
        new_ids = (
            batch.groupBy("entity", "natural_id")
            .agg(F.min("extract_date").alias("first_seen"))
            .join(key_map, ["entity", "natural_id"], "left_anti")
        )
        # Seed the running sum with each entity's maximum key. That row has a null date, so it sorts first.
        max_keys = key_map.groupBy("entity").agg(
            F.max("surrogate_key").alias("surrogate_key")
        )
        increments = new_ids.withColumn("surrogate_key", lit(1)).unionByName(
            max_keys, allowMissingColumns=True
        )
        numbered = add_running_aggregates(
            increments,
            ["entity"],
            ["first_seen", "natural_id"],
            {"surrogate_key": F.sum},
        )
        new_keys = numbered.where(col("natural_id").isNotNull())
        new_keys.write.mode("overwrite").parquet(
            f"{table}/extension={len(committed_paths) + 1:06d}"
        )
    return spark.read.parquet(table).drop("extension")
