"""Staging layer: deduplicated copies of the source tables with audit columns for source system and load time."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    initcap,
    lit,
    map_from_arrays,
    row_number,
    translate,
    when,
    xxhash64,
)

from tallyhouse.defaults import BATCH_DATE
from tallyhouse.functions.conventions import month_key, record_hash, map_city_to_region
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.operators.repeats import distinct_rows
from tallyhouse.sources import schemas
from tallyhouse.sources.marks import select_incremental_rows
from tallyhouse.storage import list_committed_paths, new_scratch_path

NIGHTLY_LOAD_TIME = time(2, 0)

# Source system of each staging table, and the columns hashed for downstream change detection.
STAGING_TABLES = {
    "stg_customers": (
        "core_banking",
        ["customer_id", "full_name", "kyc_status", "risk_rating"],
    ),
    "stg_accounts": ("core_banking", ["account_id", "status", "credit_limit"]),
    "stg_transactions": ("core_banking", ["txn_id", "amount", "status"]),
    "stg_contacts": ("crm", ["record_id", "contact_name"]),
    "stg_interactions": ("crm", ["record_id", "resolved"]),
    "stg_credit_scores": ("risk_engine", ["record_id", "score_value"]),
    "stg_aml_alerts": ("risk_engine", ["alert_id", "status"]),
    "stg_risk_assessments": ("risk_engine", ["record_id", "overall_risk"]),
    "stg_gl_entries": ("gl", ["entry_id", "debit_amount", "credit_amount"]),
}

# The two large tables are partitioned by the month of this column to enable partition pruning.
PARTITION_DATE_COLUMNS = {
    "stg_transactions": "txn_date",
    "stg_gl_entries": "entry_date",
}

# The ledger extract runs at 02:30; these are the runs that close the last four months of 2024.
LEDGER_CUTOFFS = (
    datetime(2024, 10, 1, 2, 30),
    datetime(2024, 11, 1, 2, 30),
    datetime(2024, 12, 1, 2, 30),
    datetime(2025, 1, 1, 2, 30),
)

# Target table for each reference data type.
CODE_TABLES = {
    "product": "products",
    "gl_account": "chart_of_accounts",
    "cost_centre": "cost_centres",
    "scheme": "payment_schemes",
    "branch": "dim_branch",
}

# Levels 0 and 1 of the chart of accounts are header accounts; entries are posted at this level or deeper.
FIRST_POSTING_LEVEL = 2


def build_staging_tables(
    spark: SparkSession,
    source: str,
    batch_date: date,
    ingested_at: datetime | None = None,
    algorithm: str = "md5",
    overrides: Mapping[str, tuple[date, datetime | None]] | None = None,
) -> dict[str, DataFrame]:
    """Build the nine staging DataFrames, each with its source columns followed by four audit columns."""
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )
    crm = spark.read.schema(schemas.CRM_SCHEMA).parquet(f"{source}/crm_records.parquet")
    risk = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    alerts = spark.read.schema(schemas.ALERTS_SCHEMA).parquet(
        f"{source}/aml_alerts.parquet"
    )
    ledger = spark.read.schema(schemas.LEDGER_SCHEMA).parquet(
        f"{source}/gl_entries.parquet"
    )

    crm_columns = ["record_id", "customer_id", "record_ts", "ingested_at"]
    contact_columns = [
        "contact_name",
        "email_primary",
        "preferred_channel",
        "relationship_manager",
        "assigned_branch",
    ]
    interaction_columns = [
        "contact_id",
        "channel",
        "category",
        "notes",
        "resolved",
        "duration_seconds",
        "sentiment_score",
    ]
    risk_columns = ["record_id", "customer_id", "record_date", "ingested_at"]
    assessment_columns = ["overall_risk", "pep_status", "adverse_media"]
    record_type = col("record_type")
    recency_rank = row_number().over(
        Window.partitionBy("alert_id").orderBy(desc("updated_at"))
    )
    source_tables = {
        "stg_customers": customers.where(
            col("extract_date") == customers.select(F.max("extract_date")).scalar()
        ),
        "stg_accounts": accounts.where(
            col("extract_date") == accounts.select(F.max("extract_date")).scalar()
        ),
        "stg_transactions": distinct_rows(transactions, "txn_id"),
        "stg_contacts": crm.where(record_type == "contact")
        .select(*crm_columns, *contact_columns)
        .distinct(),
        "stg_interactions": crm.where(record_type == "interaction")
        .select(*crm_columns, *interaction_columns)
        .distinct(),
        "stg_credit_scores": risk.where(record_type == "credit_score").select(
            *risk_columns, "score_value", "is_current"
        ),
        "stg_aml_alerts": alerts.withColumn("recency", recency_rank)
        .where(col("recency") == 1)
        .drop("recency"),
        "stg_risk_assessments": risk.where(record_type == "assessment").select(
            *risk_columns, *assessment_columns
        ),
        "stg_gl_entries": distinct_rows(ledger, "entry_id"),
    }

    staging_tables = {}
    for table, df in source_tables.items():
        source_system, hashed_columns = STAGING_TABLES[table]
        table_batch_date, loaded_at = (overrides or {}).get(
            table, (batch_date, ingested_at)
        )
        loaded_at = loaded_at or datetime.combine(table_batch_date, NIGHTLY_LOAD_TIME)
        staging_tables[table] = df.withColumns(
            {
                "_batch_id": lit(f"BATCH-{table_batch_date:%Y%m%d}-001"),
                "_source_system": lit(source_system),
                "_ingested_at": lit(loaded_at.isoformat()).cast("timestamp_ntz"),
                "_record_hash": record_hash(df.schema, hashed_columns, algorithm),
            }
        )
    return staging_tables


def get_partition_columns(table: str) -> dict[str, Column]:
    """Return a staging table's partition column expressions. Small tables are unpartitioned."""
    return (
        {"month_key": month_key(PARTITION_DATE_COLUMNS[table])}
        if table in PARTITION_DATE_COLUMNS
        else {}
    )


def staging_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_date: date = BATCH_DATE,
    ingested_at: datetime | None = None,
    algorithm: str = "md5",
    overrides: Mapping[str, tuple[date, datetime | None]] | None = None,
) -> DataFrame:
    """Write the nine staging tables and return the batch ID and record hash of every staged record.

    ``ingested_at`` defaults to the nightly load time on the batch date. ``overrides`` sets the batch date and
    ingestion time per table, for feeds last delivered on an earlier day. ``algorithm`` is md5 or sha256.
    Staging holds one batch at a time, so a rerun overwrites it.
    """
    target = target or new_scratch_path(spark)
    tables = build_staging_tables(
        spark, source, batch_date, ingested_at, algorithm, overrides
    )

    def load_table(table: str) -> DataFrame:
        partition_columns = get_partition_columns(table)
        df = tables[table].withColumns(partition_columns)
        df.write.mode("overwrite").partitionBy(*partition_columns).parquet(
            f"{target}/{table}"
        )
        staged_df = spark.read.schema(df.schema).parquet(f"{target}/{table}")
        return staged_df.select(
            lit(table).alias("stg_table"),
            col(staged_df.columns[0]).alias("source_id"),
            col("_source_system").alias("source_system"),
            col("_batch_id").alias("batch_id"),
            col("_record_hash").alias("record_hash"),
        )

    # The tables are independent, so load them concurrently: small tables use capacity the large ones leave idle.
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load_table), table)
            for table in tables
        ]
    return reduce(DataFrame.unionByName, [future.result() for future in futures])


def gl_incremental_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = LEDGER_CUTOFFS,
) -> DataFrame:
    """For each cutoff in order, stage the ledger entries ingested since the high-water mark.

    Each run writes one cutoff partition, and the latest committed partition defines the high-water mark. Data and
    high-water mark are thus committed atomically, so interrupted or repeated runs neither lose nor duplicate rows.
    The high-water mark tracks ingestion time rather than entry date, so backdated entries are not missed. Entries
    that arrive after their cutoff has run are staged by the next cutoff. Returns the full staging table.
    """
    target = target or new_scratch_path(spark)
    table_path = f"{target}/stg_gl_increments"
    ledger = spark.read.schema(schemas.LEDGER_SCHEMA).parquet(
        f"{source}/gl_entries.parquet"
    )

    for cutoff in cutoffs:
        committed_paths = list_committed_paths(spark, f"{table_path}/cutoff=*")
        watermark = (
            datetime.fromisoformat(committed_paths[-1].rpartition("=")[2])
            if committed_paths
            else datetime.min
        )
        if cutoff <= watermark:
            continue
        partition = f"cutoff={cutoff:%Y%m%dT%H%M%S.%f}"
        ingested_entries = ledger.where(
            col("ingested_at") <= lit(cutoff.isoformat()).cast("timestamp_ntz")
        )
        staged_ids = spark.read.schema("entry_id bigint").parquet(*committed_paths)
        is_behind_watermark = col("ingested_at") <= lit(watermark.isoformat()).cast(
            "timestamp_ntz"
        )
        checksum_paths = [
            f"{table_path}_checksums/{p.rpartition('/')[2]}"
            for p in (partition, *committed_paths[-1:])
        ]
        new_entries = (
            select_incremental_rows(
                ingested_entries, is_behind_watermark, staged_ids, *checksum_paths
            )
            .select(
                "entry_id",
                lit(f"BATCH-{cutoff:%Y%m%d}-001").alias("load_batch_id"),
                "journal_id",
                "entry_date",
                "account_code",
                "debit_amount",
                "credit_amount",
            )
            .distinct()
        )
        new_entries.write.mode("overwrite").parquet(f"{table_path}/{partition}")
    return spark.read.parquet(*list_committed_paths(spark, f"{table_path}/cutoff=*"))


def reference_data_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split reference data into five tables, compute hierarchy levels, and return each row's target and load status.

    Rows with a broken or cyclic parent chain would be silently dropped from every rollup, so they are written
    to ``rejected_codes`` instead. These are the rows that are unreachable from any root.
    Rows with duplicate codes are all kept, and parent references resolve to the one with the lowest ``ref_id``.
    """
    target = target or new_scratch_path(spark)
    codes = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    ref_type = col("ref_type")
    level = col("hierarchy_level")
    codes = codes.where(ref_type.isin(*CODE_TABLES))

    parents = codes.groupBy(ref_type, col("code").alias("parent_code")).agg(
        F.min("ref_id").alias("parent_id")
    )
    edges = codes.join(parents, ["ref_type", "parent_code"]).select(
        "parent_id", "ref_id"
    )
    roots = codes.where(col("parent_code").isNull()).select("ref_id")
    depths = find_reachable_nodes(edges, roots, nearest_only=True).withColumnRenamed(
        "node", "ref_id"
    )
    hierarchy = codes.join(depths, "ref_id", "left").withColumns(
        {
            "target_table": map_from_arrays(
                lit(list(CODE_TABLES)), lit(list(CODE_TABLES.values()))
            )[ref_type],
            "loaded": col("depth").isNotNull(),
            "hierarchy_level": col("depth"),
            "is_posting_account": when(
                ref_type == "gl_account", col("depth") >= FIRST_POSTING_LEVEL
            ),
        }
    )

    ref_id = col("ref_id")
    code = col("code")
    name = col("name")
    category = col("category")
    columns_by_table = {
        "products": [
            ref_id.alias("product_id"),
            code.alias("product_code"),
            name.alias("product_name"),
            category.alias("product_category"),
            "interest_rate",
            col("ref_date").alias("launched_date"),
        ],
        "chart_of_accounts": [
            code.alias("account_code"),
            name.alias("account_name"),
            category.alias("account_type"),
            "subcategory",
            "risk_weight",
            "parent_code",
            level,
            "is_posting_account",
        ],
        "cost_centres": [
            code.alias("cost_centre_code"),
            name.alias("cost_centre_name"),
            category.alias("division"),
            "parent_code",
            level,
        ],
        "payment_schemes": [
            ref_id.alias("scheme_id"),
            code.alias("scheme_code"),
            name.alias("scheme_name"),
            category.alias("scheme_type"),
            "max_amount",
        ],
        "dim_branch": [
            xxhash64(ref_id).alias("branch_key"),
            ref_id.alias("branch_id"),
            code.alias("branch_code"),
            name.alias("branch_name"),
            category.alias("branch_type"),
            "city",
            map_city_to_region(col("city")).alias("region"),
        ],
    }
    for table, columns in columns_by_table.items():
        valid_df = hierarchy.where(
            col("loaded") & (col("target_table") == table)
        ).select(*columns, "is_active")
        valid_df.write.mode("overwrite").parquet(f"{target}/{table}")
    rejected_df = hierarchy.where(~col("loaded")).select(
        ref_id, ref_type, code, name, "parent_code"
    )
    rejected_df.write.mode("overwrite").parquet(f"{target}/rejected_codes")
    return hierarchy.select(
        ref_id,
        ref_type,
        code,
        name,
        "is_active",
        "target_table",
        "loaded",
        level,
        "is_posting_account",
    )


def txn_conform(spark: SparkSession, source: str) -> DataFrame:
    """Standardise each transaction's sign, channel and narrative by type, and flag sign or channel changes."""
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .select("txn_id", "txn_type", "amount", "channel", "counterparty_name")
        .distinct()
    )
    txn_type = col("txn_type")
    signed = when(
        txn_type.isin("salary", "transfer_in", "interest"), F.abs("amount")
    ).otherwise(-F.abs("amount"))
    standard_channel = (
        when(
            txn_type.isin("direct_debit", "standing_order", "bacs", "interest", "fee"),
            "batch",
        )
        .when(txn_type == "atm_withdrawal", "atm")
        .when(txn_type == "chaps", "api")
        .otherwise(col("channel"))
    )
    return transactions.select(
        "txn_id",
        signed.alias("signed_amount"),
        standard_channel.alias("standard_channel"),
        concat_ws(
            " - ", initcap(translate(txn_type, "_", " ")), "counterparty_name"
        ).alias("narrative"),
        (signed != col("amount")).alias("sign_changed"),
        (~standard_channel.eqNullSafe(col("channel"))).alias("channel_changed"),
    )
