"""Incremental dimension and fact table updates for the nightly load.

Facts are partitioned by month and by the run that staged the rows, so a quiet run (one with no new extracts) normally
only appends. A partition is rewritten only if it is inconsistent with the dimensions, or if a late-arriving line has
balanced or unbalanced one of its journals. Running totals per account and ledger account are persisted between runs.
Each step returns its tables' control totals, either by adding to the previous run's totals or by recomputing them.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.defaults import BALANCE_TOLERANCE, HISTORY_START
from tallyhouse.functions.conventions import month_key
from tallyhouse.operators.clustering import (
    DATA_SKIPPING_OPTIONS,
    any_of,
    range_partition_and_sort,
    build_key_filter,
)
from tallyhouse.plans.runs import Run, stage_new_rows
from tallyhouse.quality.observed import Metrics, observe_write, compute_metrics
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import (
    list_committed_paths,
    overwrite_partitions,
    new_scratch_path,
)
from tallyhouse.warehouse import dimensions, facts, history

HISTORY_FOLDERS = {
    "dim_customer_scd2": "dim_customer_history",
    "dim_account_scd2": "dim_account_history",
}

FACT_PARTITION_COLUMNS = ["month_key", "run"]
DAILY_BALANCE_KEY = ["account_id", "balance_date", "month_key"]

TRANSACTION_COLUMNS = """
    txn_id account_id txn_date txn_timestamp amount currency txn_type channel status counterparty_name""".split()
LEDGER_COLUMNS = """
    entry_id journal_id batch_id entry_date account_code cost_centre_code debit_amount credit_amount currency
    description source_system""".split()

ACCOUNT_ROUTING_SCHEMA = "account_id bigint, customer_id bigint, product_key bigint, product_code string, reason string"
ACCOUNT_TOTALS_SCHEMA = f"account_id bigint, txn_date date, amount {MONEY_TYPE}"
DAILY_LEDGER_TOTALS_SCHEMA = f"""
    entry_date date, account_code string, cost_centre_code string, debit_amount {MONEY_TYPE}, credit_amount {MONEY_TYPE}"""

TableMetrics = dict[str, Metrics]


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    return extracts.where(
        col("extract_date") == extracts.select(F.max("extract_date")).scalar()
    )


def add_metrics(previous: Metrics, delta: Metrics) -> Metrics:
    return {name: value + delta.get(name, 0) for name, value in previous.items()}


def update_histories(run: Run) -> TableMetrics:
    """Merge the extracts into the customer and account SCD2 tables. Skipped on quiet runs, which have no new extracts."""
    if run.is_quiet:
        return {table: run.last_totals[table] for table in HISTORY_FOLDERS}
    customers = history.refresh_customer_history(run.feed("bank_customers"), run.target)
    accounts = history.refresh_account_history(
        run.feed("bank_accounts"), run.feed("reference_data"), run.target
    )
    return {
        "dim_customer_scd2": compute_metrics(customers),
        "dim_account_scd2": compute_metrics(accounts),
    }


def update_dimensions(run: Run) -> TableMetrics:
    """Rebuild the customer and account dimensions if their feeds have new data, and upsert products if they changed."""
    spark = run.spark
    target = run.target
    reference_data = run.feed("reference_data")
    metrics = {
        table: run.last_totals.get(table)
        for table in ("dim_product", "dim_customer", "dim_account")
    }

    def overwrite_table(table: str, df: DataFrame) -> Metrics:
        path = f"{target}/{table}"
        return observe_write(
            df,
            lambda observed_df: observed_df.write.options(**DATA_SKIPPING_OPTIONS)
            .mode("overwrite")
            .parquet(path),
        )

    if not run.is_quiet or run.news.keys() & {"crm_records", "risk_records"}:
        record_type = col("record_type")
        risk_records = run.feed("risk_records")
        customers = dimensions.build_customer_dimension(
            get_latest_extract(run.feed("bank_customers")),
            run.feed("crm_records").where(record_type == "contact"),
            risk_records.where(record_type == "credit_score"),
            risk_records.where(record_type == "assessment"),
        )
        metrics["dim_customer"] = overwrite_table("dim_customer", customers)
    if run.is_quiet:
        return metrics

    products = dimensions.build_product_dimension(reference_data)
    snapshot_paths = list_committed_paths(
        spark, f"{target}/stg_product_lists/snapshot=*"
    )
    previous_products = spark.read.schema(products.schema).parquet(*snapshot_paths[-1:])
    if (
        not snapshot_paths
        or not products.exceptAll(previous_products)
        .union(previous_products.exceptAll(products))
        .isEmpty()
    ):
        dimensions.upsert_products(reference_data, target)
        products.write.parquet(f"{target}/stg_product_lists/snapshot={run.number}")
    metrics["dim_product"] = compute_metrics(
        run.table("dim_product", "product_id bigint")
    )

    overwrite_table(
        "stg_account_extract", get_latest_extract(run.feed("bank_accounts"))
    )
    extract = run.table("stg_account_extract", schemas.ACCOUNTS_SCHEMA)
    accounts = range_partition_and_sort(
        dimensions.build_account_dimension(extract, reference_data),
        dimensions.OWNER_SORT_COLUMNS,
    )
    metrics["dim_account"] = overwrite_table("dim_account", accounts)
    return metrics


def get_listed_products(run: Run) -> DataFrame:
    """Return the ``dim_product`` rows in the latest product list, since the dimension also retains retired products."""
    latest_snapshot = run.spark.read.parquet(
        list_committed_paths(run.spark, f"{run.target}/stg_product_lists/snapshot=*")[
            -1
        ]
    )
    return run.table("dim_product").join(latest_snapshot, "product_id", "left_semi")


def write_fact_partitions(
    run: Run,
    table: str,
    staged_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    stale_partitions: Sequence[tuple[int, int]],
    sort_columns: Sequence[str],
    amount_column: str,
) -> Metrics:
    """Build a fact's new rows and ``stale_partitions`` from the staged rows, and write them sorted by ``sort_columns``."""
    path = f"{run.target}/{table}"
    is_new = col("run") == run.number
    if stale_partitions:
        is_stale = any_of(
            [
                (col("month_key") == month) & (col("run") == run_number)
                for month, run_number in stale_partitions
            ]
        )
        rebuilt_df = range_partition_and_sort(
            transform(staged_df.where(is_stale)),
            [*FACT_PARTITION_COLUMNS, *sort_columns],
        )
        overwrite_partitions(
            rebuilt_df,
            path,
            FACT_PARTITION_COLUMNS,
            stale_partitions,
            **DATA_SKIPPING_OPTIONS,
        )

    def write(df: DataFrame) -> None:
        writer = df.write.mode("append" if run.finished else "overwrite").options(
            **DATA_SKIPPING_OPTIONS
        )
        writer.partitionBy(FACT_PARTITION_COLUMNS).parquet(path)

    write_metrics = observe_write(
        range_partition_and_sort(
            transform(staged_df.where(is_new)), [*FACT_PARTITION_COLUMNS, *sort_columns]
        ),
        write,
        [amount_column],
    )
    if run.is_quiet:
        return add_metrics(run.last_totals[table], write_metrics)
    return (
        compute_metrics(
            run.table(table, f"{amount_column} {MONEY_TYPE}"), [amount_column]
        )
        if run.finished
        else write_metrics
    )


def collect_partitions(df: DataFrame) -> list[tuple[int, int]]:
    """Return the distinct partition values in ``df``. They are bounded by the calendar, so are safe to collect."""
    return [
        tuple(partition)
        for partition in df.select(FACT_PARTITION_COLUMNS).distinct().collect()
    ]


def update_transactions(run: Run) -> TableMetrics:
    """Stage new transactions, then update the transaction fact, its rejects table and the daily balances."""
    staged_df, staging_metrics = stage_new_rows(
        run, "transactions", "stg_transaction_batches", TRANSACTION_COLUMNS, "txn_date"
    )
    customers = run.table("dim_customer")
    products = get_listed_products(run)
    account_keys = facts.resolve_account_keys(
        run.table("dim_account"), customers, products
    )
    reject_reasons = facts.get_account_reject_reasons(
        run.table("stg_account_extract", schemas.ACCOUNTS_SCHEMA), customers, products
    )

    # A partition is stale if one of its accounts changed owner or product, was added or removed, or if its run failed.
    stale_partitions = []
    if run.finished and not run.is_quiet:
        routing = struct("customer_id", "product_key", "product_code", "reason").alias(
            "route"
        )
        current_routing = reject_reasons.join(
            account_keys.drop("customer_id"), "account_id", "left"
        ).select("account_id", routing)
        routing_changed = coalesce(
            col("taken") != col("route"), ~col("taken.reason").eqNullSafe("no_account")
        )
        stale_partitions = collect_partitions(
            read_stored_transactions(run, ACCOUNT_ROUTING_SCHEMA)
            .select(*FACT_PARTITION_COLUMNS, "account_id", routing.alias("taken"))
            .distinct()
            .join(current_routing, "account_id", "left")
            .where(routing_changed | ~col("run").isin(run.finished))
        )

    transforms = {
        "fact_transactions": lambda df: facts.build_transaction_fact(
            df, account_keys, carried=["run"]
        ),
        "fact_transaction_rejects": lambda df: facts.build_transaction_rejects(
            df, reject_reasons, carried=FACT_PARTITION_COLUMNS
        ),
    }
    fact_metrics = {
        table: write_fact_partitions(
            run,
            table,
            staged_df,
            transform,
            stale_partitions,
            facts.TRANSACTION_SORT_COLUMNS,
            "amount",
        )
        for table, transform in transforms.items()
    }
    balance_metrics = update_balances(run, customers, products)
    return {
        "stg_transaction_batches": staging_metrics,
        **fact_metrics,
        "fact_daily_balances": balance_metrics,
    }


def read_stored_transactions(run: Run, data_schema: str) -> DataFrame:
    """Read the ``data_schema`` and partition columns of all stored transactions, both accepted and rejected."""
    schema = f"{data_schema}, month_key int, run bigint"
    return run.table("fact_transactions", schema).union(
        run.table("fact_transaction_rejects", schema)
    )


def read_completed_transactions(run: Run) -> DataFrame:
    """Read completed transactions, including rejected ones because they still affect account balances."""
    return read_stored_transactions(
        run, f"{ACCOUNT_TOTALS_SCHEMA}, status string"
    ).where(col("status") == "completed")


def get_late_transactions(run: Run) -> DataFrame:
    """Return a quiet run's late-arriving completed transactions, dated on or before the previous report date."""
    return read_completed_transactions(run).where(
        (col("run") == run.number) & (col("txn_date") <= run.last_report_date)
    )


def get_restated_accounts(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the accounts with late-arriving transactions and their daily totals, with this run's flagged ``is_new``."""
    late_account_ids = get_late_transactions(run).select("account_id").distinct()
    scratch_path = new_scratch_path(run.spark)
    account_filter = build_key_filter(late_account_ids)
    extract = run.table("stg_account_extract", schemas.ACCOUNTS_SCHEMA)
    accounts = extract.where(account_filter).join(
        late_account_ids, "account_id", "left_semi"
    )
    daily_totals = (
        read_completed_transactions(run)
        .where(account_filter)
        .join(late_account_ids.hint("rebalance"), "account_id", "left_semi")
        .groupBy("account_id", "txn_date", (col("run") == run.number).alias("is_new"))
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("amount"))
    )
    daily_totals.write.parquet(scratch_path)
    return accounts, run.spark.read.schema(daily_totals.schema).parquet(scratch_path)


def update_balances(run: Run, customers: DataFrame, products: DataFrame) -> Metrics:
    """Update each account's running totals and daily balances up to the report date.

    A quiet run appends the new dates, plus corrections for only those balances changed by late-arriving transactions.
    Any other run writes a new snapshot, because every row depends on the account extract.
    """
    extract = run.table("stg_account_extract", schemas.ACCOUNTS_SCHEMA)
    txn_date = col("txn_date")
    transactions = read_completed_transactions(run)
    table = f"{run.target}/fact_daily_balances"
    start_date, snapshot_path = HISTORY_START, f"{table}/snapshot={run.number}"
    if run.is_quiet:
        last_report_date = run.last_report_date
        previous_totals = run.last_release("account_totals", ACCOUNT_TOTALS_SCHEMA)
        unreported_txns = transactions.where(
            (col("month_key") >= month_key(lit(last_report_date)))
            & (txn_date > last_report_date)
        )
        transactions = previous_totals.union(
            unreported_txns.union(get_late_transactions(run)).select(
                previous_totals.columns
            )
        )
        start_date = max(HISTORY_START, last_report_date + timedelta(days=1))
        snapshot_path = list_committed_paths(run.spark, f"{table}/snapshot=*")[-1]

    # Aggregate each account's credits and debits into one row each, keeping the latest transaction date.
    by_sign = transactions.where(txn_date <= run.report_date).groupBy(
        "account_id", (col("amount") > 0).alias("is_credit")
    )
    account_totals = by_sign.agg(
        F.max(txn_date).alias("txn_date"),
        F.sum("amount").cast(MONEY_TYPE).alias("amount"),
    )
    run.release("account_totals", account_totals.drop("is_credit"))

    def append_balances(df: DataFrame, change_no: int = 0) -> None:
        versioned_df = df.drop("restated_by").withColumn("change_no", lit(change_no))
        sorted_df = versioned_df.sortWithinPartitions(
            "month_key", "change_no", *DAILY_BALANCE_KEY
        )
        sorted_df.write.options(**DATA_SKIPPING_OPTIONS).mode("append").partitionBy(
            "month_key", "change_no"
        ).parquet(snapshot_path)

    new_balances = facts.build_daily_balance_fact(
        extract, customers, products, transactions, start_date, run.report_date
    )
    write_metrics = observe_write(new_balances, append_balances, ["ledger_balance"])
    if not run.is_quiet:
        return write_metrics

    accounts, daily_totals = get_restated_accounts(run)
    published_balances, restated_balances = (
        facts.build_daily_balance_fact(
            accounts, customers, products, df, HISTORY_START, run.last_report_date
        )
        for df in (daily_totals.where(~col("is_new")), daily_totals)
    )
    corrections = (
        restated_balances.join(
            published_balances.select(
                *DAILY_BALANCE_KEY, col("ledger_balance").alias("published")
            ),
            DAILY_BALANCE_KEY,
        )
        .select(
            *restated_balances.columns,
            (col("ledger_balance") - col("published")).alias("restated_by"),
        )
        .where(col("restated_by") != 0)
    )
    correction_metrics = observe_write(
        corrections, lambda df: append_balances(df, run.number), ["restated_by"]
    )
    write_metrics["ledger_balance"] += correction_metrics["restated_by"]
    return add_metrics(run.last_totals["fact_daily_balances"], write_metrics)


def find_stale_ledger_partitions(
    run: Run,
    ledger_accounts: DataFrame,
    previous_imbalances: DataFrame,
    current_imbalances: DataFrame,
) -> list[tuple[int, int]]:
    """Return the ledger fact partitions with an outdated ``journal_balanced`` or ``account_type``, or from a failed run."""
    data_schema = "journal_id string, account_code string, account_type string, journal_balanced boolean"
    entries = run.table("fact_gl_entries", f"{data_schema}, month_key int, run bigint")
    is_unbalanced = F.abs("imbalance") > BALANCE_TOLERANCE
    if run.is_quiet:
        changed_journals = (
            previous_imbalances.union(current_imbalances)
            .where(is_unbalanced)
            .groupBy("journal_id")
            .count()
            .where(col("count") == 1)
        )
        changed_ids = changed_journals.select("journal_id")
        return collect_partitions(
            entries.where(build_key_filter(changed_ids)).join(
                changed_ids.hint("rebalance"), "journal_id", "left_semi"
            )
        )
    has_stale_flag = col("journal_balanced") == coalesce(is_unbalanced, lit(False))
    return collect_partitions(
        entries.join(
            ledger_accounts.select(
                "account_code", col("account_type").alias("charted")
            ),
            "account_code",
            "left",
        )
        .join(current_imbalances, "journal_id", "left")
        .where(
            has_stale_flag
            | ~col("account_type").eqNullSafe(col("charted"))
            | ~col("run").isin(run.finished)
        )
    )


def update_ledger(run: Run) -> TableMetrics:
    """Stage new ledger lines, update the ledger fact, and add the new lines to the daily totals per account."""
    staged_df, staging_metrics = stage_new_rows(
        run, "ledger_lines", "stg_gl_batches", LEDGER_COLUMNS, "entry_date"
    )
    ledger_accounts = dimensions.build_ledger_account_dimension(
        run.feed("reference_data")
    )
    is_new = col("run") == run.number

    # A late-arriving line can balance or unbalance an old journal, so journal imbalances are persisted between runs.
    previous_imbalances = run.last_release(
        "journal_imbalances", facts.JOURNAL_IMBALANCES_SCHEMA
    )
    postings = staged_df.where(is_new).select(
        "journal_id", "debit_amount", "credit_amount"
    )
    current_imbalances = run.release(
        "journal_imbalances",
        facts.compute_journal_imbalances(
            postings.union(previous_imbalances.select("*", lit(0)))
        ),
    )

    def build_fact(lines: DataFrame) -> DataFrame:
        return facts.build_ledger_fact(
            lines, ledger_accounts, current_imbalances, carried=["run"]
        )

    stale_partitions = (
        find_stale_ledger_partitions(
            run, ledger_accounts, previous_imbalances, current_imbalances
        )
        if run.finished
        else []
    )
    fact_metrics = write_fact_partitions(
        run,
        "fact_gl_entries",
        staged_df,
        build_fact,
        stale_partitions,
        facts.LEDGER_SORT_COLUMNS,
        "debit_amount",
    )

    previous_totals = run.last_release("ledger_days", DAILY_LEDGER_TOTALS_SCHEMA)
    amount_columns = ["debit_amount", "credit_amount"]
    new_entries = (
        run.table("fact_gl_entries", f"{facts.LEDGER_AMOUNTS_SCHEMA}, run bigint")
        .where(is_new)
        .select(previous_totals.columns)
    )
    by_day = previous_totals.union(new_entries).groupBy(
        previous_totals.drop(*amount_columns).columns
    )
    run.release(
        "ledger_days",
        by_day.agg(
            *(F.sum(column).cast(MONEY_TYPE).alias(column) for column in amount_columns)
        ),
    )
    return {"stg_gl_batches": staging_metrics, "fact_gl_entries": fact_metrics}
