"""Fact tables for transactions, ledger lines and balances, plus the customer-account bridge and load rejects.

Large facts are partitioned by ``month_key`` (yyyyMM) to enable partition pruning by reporting period.
Within each month, rows are sorted by account or journal to enable data skipping.
No join here uses a broadcast hint. Spark broadcasts a side when its statistics show it is small; otherwise it
shuffles both sides, and adaptive query execution splits skewed account partitions across multiple tasks.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.defaults import BALANCE_TOLERANCE, HISTORY_START, REPORT_DATE
from tallyhouse.functions.conventions import date_key, month_key
from tallyhouse.operators.clustering import (
    DATA_SKIPPING_OPTIONS,
    range_partition_and_sort,
    estimate_sort_tasks,
    write_clustered,
)
from tallyhouse.operators.ordered import add_running_aggregates
from tallyhouse.operators.repeats import distinct_rows
from tallyhouse.sources import schemas
from tallyhouse.sources.marks import select_incremental_rows
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import list_committed_paths, new_scratch_path, materialize
from tallyhouse.warehouse.dimensions import (
    build_account_dimension,
    build_ledger_account_dimension,
    build_product_dimension,
)

DIMENSION_KEYS = ["account_key", "customer_key", "product_key"]
TRANSACTION_SORT_COLUMNS = ["account_id", "txn_date", "txn_id"]
LEDGER_SORT_COLUMNS = ["journal_id", "entry_id"]

# Columns the marts read from the two large facts. An explicit schema also lets them read a fact with no partitions.
TRANSACTION_AMOUNTS_SCHEMA = "account_id bigint, txn_date date, status string, amount decimal(15,2), month_key int"
LEDGER_AMOUNTS_SCHEMA = """
    entry_date date, account_code string, cost_centre_code string, debit_amount decimal(15,2),
    credit_amount decimal(15,2), month_key int"""

HELD_TRANSACTIONS_SCHEMA = "txn_id bigint, account_id bigint, txn_date date, amount decimal(15,2), attempts int"
LOADED_TRANSACTIONS_SCHEMA = (
    f"{HELD_TRANSACTIONS_SCHEMA}, customer_id bigint, load_date date"
)
JOURNAL_IMBALANCES_SCHEMA = f"journal_id string, imbalance {MONEY_TYPE}"


def resolve_account_keys(
    accounts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Resolve the account, customer and product keys for each account dimension row with a match in ``customers``.

    Resolving them per account first means that the transactions are joined once instead of three times.
    A duplicated product code resolves to its lowest key.
    """
    # The aggregate is already partitioned by code. Spark can split a skewed product only after a reshuffle.
    product_keys = (
        products.groupBy("product_code")
        .agg(F.min("product_key").alias("product_key"))
        .hint("rebalance")
    )
    return (
        accounts.join(product_keys, "product_code")
        .join(customers, "customer_id", "left_semi")
        .withColumn("customer_key", xxhash64("customer_id"))
        .select(
            "customer_key",
            "account_key",
            "product_key",
            "customer_id",
            "account_id",
            "product_code",
            "opened_date",
        )
    )


def build_transaction_fact(
    transactions: DataFrame, account_keys: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Build one row per transaction whose account is in ``account_keys``, appending any ``carried`` columns."""
    return transactions.join(account_keys, "account_id").select(
        "txn_id",
        date_key("txn_date").alias("date_key"),
        "customer_key",
        "account_key",
        "product_key",
        "customer_id",
        "account_id",
        "product_code",
        "txn_date",
        "txn_timestamp",
        "amount",
        F.abs("amount").alias("amount_abs"),
        (col("amount") > 0).alias("is_credit"),
        "currency",
        "txn_type",
        "channel",
        "status",
        "counterparty_name",
        month_key("txn_date").alias("month_key"),
        *carried,
    )


def fact_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the deduplicated transaction fact with its account, customer and product keys."""
    target = target or new_scratch_path(spark)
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
    detail_columns = ["currency", "txn_type", "channel", "status", "counterparty_name"]
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .select(
            "txn_id",
            "account_id",
            "txn_date",
            "txn_timestamp",
            "amount",
            *detail_columns,
        )
    )

    account_keys = resolve_account_keys(
        build_account_dimension(accounts, ref_data),
        customers,
        build_product_dimension(ref_data),
    )
    fact = build_transaction_fact(distinct_rows(transactions, "txn_id"), account_keys)
    # The added keys and measures roughly double the size of each row being sorted.
    num_tasks = estimate_sort_tasks(spark, 2 * transactions.count())
    write_clustered(
        fact,
        f"{target}/fact_transactions",
        TRANSACTION_SORT_COLUMNS,
        partition_by=["month_key"],
        tasks=num_tasks,
    )
    return (
        spark.read.schema(fact.schema)
        .parquet(f"{target}/fact_transactions")
        .drop("month_key")
    )


def build_customer_account_bridge(account_keys: DataFrame) -> DataFrame:
    """Link each account from ``resolve_account_keys`` to its owner, effective from the account's opening date."""
    return account_keys.select(
        "customer_key",
        "account_key",
        "customer_id",
        "account_id",
        lit("primary").alias("relationship_type"),
        col("opened_date").alias("effective_from"),
        lit(None).cast("date").alias("effective_to"),
        lit(True).alias("is_current"),
    )


def bridge_customer_account(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the bridge table between current customers and the accounts they own."""
    target = target or new_scratch_path(spark)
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

    bridge = build_customer_account_bridge(
        resolve_account_keys(
            build_account_dimension(accounts, ref_data),
            customers,
            build_product_dimension(ref_data),
        )
    )
    bridge.write.mode("overwrite").parquet(f"{target}/bridge_customer_account")
    return spark.read.parquet(f"{target}/bridge_customer_account")


def get_account_reject_reasons(
    accounts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each account in an extract with its customer id and reject ``reason``, which is null if it is valid."""
    reason = when(col("product_key").isNull(), "no_product").when(
        col("customer_ref").isNull(), "no_customer"
    )
    return (
        accounts.join(products, "product_id", "left")
        .join(customers.select("customer_id", "customer_ref"), "customer_id", "left")
        .select("account_id", "customer_id", reason.alias("reason"))
    )


def build_transaction_rejects(
    transactions: DataFrame, reject_reasons: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return transactions whose account is missing or rejected in ``reject_reasons``, with the customer id and reason.

    Few accounts are rejected. Materializing them gives Spark size statistics, so it can avoid shuffling transactions.
    """
    reason = when(col("customer_id").isNull(), "no_account").otherwise(col("reason"))
    rejected_accounts = materialize(
        transactions.select("account_id")
        .distinct()
        .join(reject_reasons, "account_id", "left")
        .select(
            col("account_id").alias("refused_id"), "customer_id", reason.alias("reason")
        )
        .where(col("reason").isNotNull())
    )
    rejects = transactions.join(
        rejected_accounts, col("account_id").eqNullSafe(col("refused_id"))
    )
    return rejects.select(
        "txn_id",
        "reason",
        "account_id",
        "customer_id",
        "txn_date",
        "amount",
        "status",
        *carried,
    )


def check_load_totals(totals: DataFrame) -> None:
    """Raise ``ValueError`` unless the 'accepted' and 'rejected' rows of ``totals`` sum to its 'source' row."""
    by_side = {row.side: row for row in totals.collect()}
    for measure in ("txn_count", "amount"):
        source, accepted, rejected = (
            by_side[side][measure] if side in by_side else 0
            for side in ("source", "accepted", "rejected")
        )
        if accepted + rejected != source:
            raise ValueError(
                f"{measure}: {accepted} accepted and {rejected} rejected, but the source has {source}"
            )


def fact_transaction_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the transactions that the fact load would silently drop, with a reject reason for each.

    The stored rejects are then reconciled: accepted plus rejected transactions must match the source in count
    and amount. The three totals are written to ``fact_transaction_totals``, and a mismatch raises ``ValueError``.
    """
    target = target or new_scratch_path(spark)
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
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .select("txn_id", "account_id", "txn_date", "amount", "status")
        .distinct()
    )

    products = build_product_dimension(ref_data)
    rejects = build_transaction_rejects(
        transactions, get_account_reject_reasons(accounts, customers, products)
    )
    rejects.write.mode("overwrite").parquet(f"{target}/fact_transaction_rejects")
    rejects = spark.read.parquet(f"{target}/fact_transaction_rejects")

    sides = when(col("account_key").isNull(), lit(["source"])).otherwise(
        lit(["source", "accepted"])
    )
    totals = (
        transactions.groupBy("account_id")
        .agg(count("*").alias("txn_count"), F.sum("amount").alias("amount"))
        .join(
            resolve_account_keys(
                build_account_dimension(accounts, ref_data), customers, products
            ),
            "account_id",
            "left",
        )
        .select(explode(sides).alias("side"), "txn_count", "amount")
        .union(rejects.select(lit("rejected"), lit(1), "amount"))
        .groupBy("side")
        .agg(F.sum("txn_count").alias("txn_count"), F.sum("amount").alias("amount"))
    )
    totals.write.mode("overwrite").parquet(f"{target}/fact_transaction_totals")
    check_load_totals(spark.read.parquet(f"{target}/fact_transaction_totals"))
    return rejects.drop("status")


def fact_incremental_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load one batch of transactions per account extract, holding those with late-arriving accounts in suspense.

    Each load runs the day after its extract. It processes transactions ingested since the previous load and retries
    those left in suspense. It writes a new ``transaction_suspense`` snapshot first, then commits by writing its
    ``transaction_loads`` partition, so an interrupted or repeated load cannot lose or duplicate rows.
    """
    target = target or new_scratch_path(spark)
    fact_path = f"{target}/transaction_loads"
    suspense_path = f"{target}/transaction_suspense"
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )
    extracts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    ingested_at = col("ingested_at")
    cutoff_offset = lit(timedelta(days=2))

    loaded_dates = [
        date.fromisoformat(path.rpartition("=")[2])
        for path in list_committed_paths(spark, f"{fact_path}/load=*")
    ]
    held = spark.read.schema(HELD_TRANSACTIONS_SCHEMA).parquet(
        *(f"{suspense_path}/snapshot={day}" for day in loaded_dates[-1:])
    )
    for day in sorted(
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    ):
        if loaded_dates and day <= loaded_dates[-1]:
            continue
        available = transactions.where(
            ingested_at < lit(day).cast("timestamp_ntz") + cutoff_offset
        )
        is_before_watermark = (
            ingested_at
            < lit(str(max(loaded_dates, default=date.min))).cast("timestamp_ntz")
            + cutoff_offset
        )
        loaded_ids = spark.read.schema("txn_id bigint").parquet(
            *(f"{fact_path}/load={load_date}" for load_date in loaded_dates)
        )
        checksum_paths = [
            f"{fact_path}_checksums/load={load_date}"
            for load_date in (day, *loaded_dates[-1:])
        ]
        incoming = select_incremental_rows(
            available,
            is_before_watermark,
            loaded_ids.union(held.select("txn_id")),
            *checksum_paths,
        )
        new_txns = (
            incoming.select("txn_id", "account_id", "txn_date", "amount")
            .distinct()
            .withColumn("attempts", lit(0))
        )
        batch = new_txns.unionByName(held).withColumn("attempts", col("attempts") + 1)
        accounts = extracts.where(col("extract_date") == day).select(
            "account_id", "customer_id"
        )

        batch.join(accounts, "account_id", "left_anti").write.mode("overwrite").parquet(
            f"{suspense_path}/snapshot={day}"
        )
        loaded = batch.join(accounts, "account_id").withColumn("load_date", lit(day))
        loaded.write.mode("overwrite").parquet(f"{fact_path}/load={day}")
        held = spark.read.schema(HELD_TRANSACTIONS_SCHEMA).parquet(
            f"{suspense_path}/snapshot={day}"
        )
        loaded_dates.append(day)

    loaded = spark.read.schema(LOADED_TRANSACTIONS_SCHEMA).parquet(
        *(f"{fact_path}/load={day}" for day in loaded_dates)
    )
    return (
        loaded.withColumn("state", lit("loaded"))
        .unionByName(held.withColumn("state", lit("held")), allowMissingColumns=True)
        .select(
            "txn_id",
            "state",
            "load_date",
            "attempts",
            "account_id",
            "customer_id",
            "txn_date",
            "amount",
        )
    )


def compute_journal_imbalances(lines: DataFrame) -> DataFrame:
    """Return each journal with a non-zero ``imbalance`` (debits minus credits)."""
    imbalance = F.sum(col("debit_amount") - col("credit_amount")).cast(MONEY_TYPE)
    return (
        lines.groupBy("journal_id")
        .agg(imbalance.alias("imbalance"))
        .where(col("imbalance") != 0)
    )


def build_ledger_fact(
    lines: DataFrame,
    ledger_accounts: DataFrame,
    imbalances: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build one row per ledger line with its net amount, its account type and whether its journal balances.

    If ``lines`` is a subset of the ledger, pass ``imbalances`` from ``compute_journal_imbalances`` on the full ledger.
    """
    if imbalances is None:
        # Few journals are unbalanced. Writing them out gives Spark size statistics, so it can avoid shuffling lines.
        scratch_path = new_scratch_path(lines.sparkSession)
        compute_journal_imbalances(lines).write.parquet(scratch_path)
        imbalances = lines.sparkSession.read.schema(JOURNAL_IMBALANCES_SCHEMA).parquet(
            scratch_path
        )

    return (
        lines.join(ledger_accounts, "account_code", "left")
        .join(
            imbalances.where(F.abs("imbalance") > BALANCE_TOLERANCE),
            "journal_id",
            "left",
        )
        .select(
            xxhash64("entry_id").alias("gl_key"),
            "entry_id",
            date_key("entry_date").alias("date_key"),
            "journal_id",
            "batch_id",
            "account_code",
            "account_type",
            "cost_centre_code",
            "debit_amount",
            "credit_amount",
            (col("debit_amount") - col("credit_amount"))
            .cast(MONEY_TYPE)
            .alias("net_amount"),
            "currency",
            "source_system",
            "description",
            col("imbalance").isNull().alias("journal_balanced"),
            "entry_date",
            month_key("entry_date").alias("month_key"),
            *carried,
        )
    )


def fact_gl_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the ledger fact. Lines with unbalanced journals or unknown accounts are flagged rather than dropped."""
    target = target or new_scratch_path(spark)
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .drop(
            "posting_date",
            "source_reference",
            "reversal_of",
            "is_manual",
            "ingested_at",
        )
        .distinct()
    )

    fact = build_ledger_fact(lines, build_ledger_account_dimension(ref_data))
    write_clustered(
        fact,
        f"{target}/fact_gl_entries",
        LEDGER_SORT_COLUMNS,
        partition_by=["month_key"],
    )
    return (
        spark.read.schema(fact.schema)
        .parquet(f"{target}/fact_gl_entries")
        .drop("entry_date", "month_key")
    )


def compute_balance_intervals(
    accounts: DataFrame, transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each account's intervals of constant ``ledger_balance`` (``since`` to ``until``) within the date range.

    Expects completed ``transactions`` only. They are aggregated by day first, which bounds the window partition size.
    Ids missing from ``accounts`` start at a zero balance and are dropped when the caller joins to its accounts.
    """
    account_window = Window.partitionBy("account_id").orderBy("since")
    return (
        transactions.where(col("txn_date") <= last_day)
        .select(
            "account_id", greatest("txn_date", lit(first_day)).alias("since"), "amount"
        )
        .union(accounts.select("account_id", lit(first_day), "opening_balance"))
        .groupBy("account_id", "since")
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("change"))
        .withColumn(
            "until",
            least(date_sub(lead("since").over(account_window), 1), lit(last_day)),
        )
        .withColumn(
            "ledger_balance", F.sum("change").over(account_window).cast(MONEY_TYPE)
        )
    )


def build_daily_balance_fact(
    accounts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    transactions: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Build one row per account for each day it is open. A dimension key is null if there is no matching row.

    Balance intervals are split at month boundaries, then range-partitioned and sorted by month, account and date.
    They are exploded into daily rows only afterwards, so the full daily table is never shuffled.
    The partition count scales with the number of account-days. Spark does not know the output is sorted, so writers
    must sort by all three columns explicitly, or Spark would re-sort by month alone.
    """
    num_tasks = estimate_sort_tasks(
        accounts.sparkSession, accounts.count() * ((last_day - first_day).days + 1)
    )
    customer_keys = customers.select(
        "customer_id", xxhash64("customer_id").alias("customer_key")
    )
    accounts_with_keys = (
        accounts.join(
            products.select("product_id", "product_key"), "product_id", "left"
        )
        .join(customer_keys, "customer_id", "left")
        .withColumn(
            "account_key", when(col("product_key").isNotNull(), xxhash64("account_id"))
        )
    )
    start = greatest("since", "opened_date")
    end = least("until", "closed_date")
    total_limit = coalesce("overdraft_limit", lit(0)) + coalesce("credit_limit", lit(0))
    first_month = trunc(start, "month")
    max_month_offset = months_between(trunc(end, "month"), first_month).cast("int")
    intervals = (
        compute_balance_intervals(accounts, transactions, first_day, last_day)
        .join(accounts_with_keys, "account_id")
        .where(start <= end)
        .withColumn(
            "available_balance", (col("ledger_balance") + total_limit).cast(MONEY_TYPE)
        )
        .withColumn("month_no", explode(sequence(lit(0), max_month_offset)))
        .withColumn("month", add_months(first_month, "month_no"))
        .withColumns(
            {
                "since": greatest(start, "month"),
                "until": least(end, F.last_day("month")),
            }
        )
        .withColumn("month_key", month_key("month"))
    )
    return (
        range_partition_and_sort(
            intervals, ["month_key", "account_id", "since"], num_tasks
        )
        .withColumn("day_no", explode(sequence(unix_date("since"), unix_date("until"))))
        .withColumn("balance_date", date_from_unix_date("day_no"))
        .select(
            "account_id",
            "balance_date",
            date_key("balance_date").alias("date_key"),
            "customer_id",
            "ledger_balance",
            "available_balance",
            *DIMENSION_KEYS,
            "month_key",
        )
    )


def fact_daily_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Write each account's end-of-day balance for every day it is open from ``first_day`` to ``last_day``.

    The stored table also includes the account, customer and product dimension keys.
    """
    target = target or new_scratch_path(spark)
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
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )

    fact = build_daily_balance_fact(
        accounts,
        customers,
        build_product_dimension(ref_data),
        transactions,
        first_day,
        last_day,
    )
    writer = fact.sortWithinPartitions(
        "month_key", "account_id", "balance_date"
    ).write.options(**DATA_SKIPPING_OPTIONS)
    writer.mode("overwrite").partitionBy("month_key").parquet(
        f"{target}/fact_daily_balances"
    )
    return (
        spark.read.schema(fact.schema)
        .parquet(f"{target}/fact_daily_balances")
        .drop(*DIMENSION_KEYS, "month_key")
    )


def txn_balance_after(spark: SparkSession, source: str) -> DataFrame:
    """Return the running account balance after each transaction, accumulated in timestamp and then id order.

    The balance is null for unknown accounts. Each opening balance is unioned in as the account's first row to
    avoid a join, and high-volume accounts are split into ranges that are summed in parallel.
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
        .select("txn_id", "account_id", "txn_timestamp", "amount", "status")
        .distinct()
    )

    entries = transactions.unionByName(
        accounts.select("account_id", "opening_balance"), allowMissingColumns=True
    )
    balance_change = (
        when(col("status") == "completed", col("amount")).otherwise(0).cast(MONEY_TYPE)
    )
    running_totals = add_running_aggregates(
        entries.withColumn("moved", balance_change),
        keys=["account_id"],
        order=[asc_nulls_first("txn_timestamp"), "txn_id"],
        aggregates={"opening_balance": F.max, "moved": F.sum},
    )
    balance = (col("opening_balance") + col("moved")).cast(MONEY_TYPE)
    return running_totals.where(col("txn_id").isNotNull()).select(
        *transactions.columns, balance.alias("balance_after")
    )
