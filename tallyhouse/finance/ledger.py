"""General ledger jobs: posting, period close, daily profit and loss (P&L), and imbalance checks.

Journal lines are aggregated by month or day before any window or hierarchy rollup is applied. Row counts are then
bounded by the chart of accounts and the date range, regardless of skew in account codes.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    grouping,
    initcap,
    last_day,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyhouse.defaults import BALANCE_TOLERANCE, REPORTING_CURRENCY
from tallyhouse.functions.conventions import date_key, month_key
from tallyhouse.operators.clustering import estimate_sort_tasks
from tallyhouse.operators.graph import find_reachable_nodes
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import list_committed_paths, new_scratch_path
from tallyhouse.warehouse.dimensions import build_ledger_account_dimension

# Maps each transaction type to its (debit, credit) ledger account codes.
POSTING_RULES = {
    "direct_debit": ("2110", "1120"),
    "standing_order": ("2110", "1120"),
    "faster_payment": ("2110", "1120"),
    "transfer_in": ("2110", "1120"),
    "bacs": ("2110", "1120"),
    "chaps": ("2110", "1120"),
    "salary": ("2110", "4210"),
    "card_payment": ("2110", "4220"),
    "interest": ("5110", "2120"),
    "fee": ("4210", "2110"),
    "loan_repayment": ("1210", "2110"),
    "mortgage_payment": ("1220", "2110"),
    "transfer_out": ("1120", "2110"),
    "atm_withdrawal": ("2110", "1130"),
}

# The account types that make up profit and loss.
PNL_ACCOUNT_TYPES = ("revenue", "expense")

# Daily P&L is published at 04:00 the next day.
PUBLICATION_DELAY = timedelta(days=1, hours=4)


def gl_post_transactions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Mapping[str, tuple[str, str]] = POSTING_RULES,
) -> DataFrame:
    """Incrementally post completed transactions to the journal and return the full journal.

    Each transaction produces a balanced two-line entry, and the journal is append-only. Transactions with a zero
    amount or no posting rule are written to ``gl_unposted``. ``gl_posted_days`` stores a checksum of each day's
    source rows, so each run compares only new or changed days against the journal.
    """
    target = target or new_scratch_path(spark)
    journal_path = f"{target}/gl_postings"
    completed = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "txn_type", "txn_date", "amount")
    )

    skip_reason = when(col("amount") == 0, "zero_amount").when(
        ~col("txn_type").isin(*rules), "no_posting_rule"
    )
    unposted = (
        completed.withColumn("reason", skip_reason)
        .where(col("reason").isNotNull())
        .distinct()
    )
    unposted.write.mode("overwrite").parquet(f"{target}/gl_unposted")

    def build_journal_lines(transactions: DataFrame) -> DataFrame:
        rule_map = map_from_arrays(
            lit(list(rules)), lit([list(pair) for pair in rules.values()])
        )
        is_debit = col("line_no") == 0
        return transactions.select(
            "*", posexplode(rule_map[col("txn_type")]).alias("line_no", "account_code")
        ).select(
            "txn_id",
            when(is_debit, "debit").otherwise("credit").alias("side"),
            concat(lit("JNL-"), col("txn_id").cast("string")).alias("journal_id"),
            concat(lit("BATCH-"), date_key("txn_date").cast("string")).alias(
                "batch_id"
            ),
            col("txn_date").alias("entry_date"),
            "account_code",
            when(is_debit, F.abs("amount"))
            .otherwise(0)
            .cast("decimal(15,2)")
            .alias("debit_amount"),
            when(~is_debit, F.abs("amount"))
            .otherwise(0)
            .cast("decimal(15,2)")
            .alias("credit_amount"),
            concat(initcap(translate("txn_type", "_", " ")), lit(" posting")).alias(
                "description"
            ),
            month_key("txn_date").alias("month_key"),
        )

    # There is only one checksum per day. Collecting them pins which source rows this run marks as processed.
    postable = completed.where(skip_reason.isNull())
    checksum = F.sum(xxhash64("txn_id").cast("decimal(19,0)"))
    daily_stats = postable.groupBy("txn_date").agg(
        checksum.alias("checksum"), count("*").alias("deliveries")
    )
    checksums = daily_stats.drop("deliveries")
    stored_checksums = spark.read.schema(checksums.schema).parquet(
        *list_committed_paths(spark, f"{target}/gl_posted_days")
    )
    changed_stats = daily_stats.join(
        stored_checksums, checksums.columns, "left_anti"
    ).toArrow()
    changed_days = changed_stats["txn_date"].to_pylist()

    # The first run creates an empty journal. Both lines of an entry are generated after the last shuffle and so
    # land in the same file, which makes an interrupted append safe to retry.
    empty_journal = build_journal_lines(completed.limit(0))
    empty_journal.write.mode("ignore").partitionBy("month_key").parquet(journal_path)
    posted = (
        spark.read.schema(empty_journal.schema)
        .parquet(journal_path)
        .where(
            col("month_key").isin({day.year * 100 + day.month for day in changed_days})
        )
        .where(col("entry_date").isin(changed_days) & (col("side") == "debit"))
    )
    pending = (
        postable.where(col("txn_date").isin(changed_days))
        .distinct()
        .join(posted, "txn_id", "left_anti")
    )
    if num_partitions := estimate_sort_tasks(
        spark, 2 * sum(changed_stats["deliveries"].to_pylist())
    ):
        pending = pending.repartition(num_partitions, "txn_date", "txn_id")
    build_journal_lines(pending).write.mode("append").partitionBy("month_key").parquet(
        journal_path
    )
    new_checksums = spark.createDataFrame(
        changed_stats.select(checksums.columns), checksums.schema
    ).coalesce(1)
    new_checksums.write.mode("append").parquet(f"{target}/gl_posted_days")
    return (
        spark.read.schema(empty_journal.schema).parquet(journal_path).drop("month_key")
    )


def gl_period_balances(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write opening balance, movements and closing balance per month, ledger account and cost centre."""
    target = target or new_scratch_path(spark)
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .select(
            "entry_id",
            "entry_date",
            "account_code",
            "cost_centre_code",
            "debit_amount",
            "credit_amount",
        )
        .distinct()
    )

    net_movement = col("period_debits") - col("period_credits")
    closing_balance = F.sum(net_movement).over(
        Window.partitionBy("account_code", "cost_centre_code").orderBy(
            "period_end_date"
        )
    )
    balances = (
        lines.groupBy(
            last_day("entry_date").alias("period_end_date"),
            "account_code",
            "cost_centre_code",
        )
        .agg(
            F.sum("debit_amount").cast(MONEY_TYPE).alias("period_debits"),
            F.sum("credit_amount").cast(MONEY_TYPE).alias("period_credits"),
        )
        .select(
            "period_end_date",
            "account_code",
            "cost_centre_code",
            (closing_balance - net_movement).cast(MONEY_TYPE).alias("opening_balance"),
            "period_debits",
            "period_credits",
            closing_balance.cast(MONEY_TYPE).alias("closing_balance"),
            lit(REPORTING_CURRENCY).alias("currency"),
        )
    )
    balances.write.mode("overwrite").parquet(f"{target}/gl_balances")
    return spark.read.parquet(f"{target}/gl_balances")


def gl_imbalances(spark: SparkSession, source: str) -> DataFrame:
    """Find batches and journals whose debits and credits do not balance.

    Both levels are checked because two unbalanced journals can offset each other within a batch.
    """
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .select(
            "entry_id",
            "batch_id",
            "journal_id",
            "entry_date",
            "debit_amount",
            "credit_amount",
            "is_manual",
        )
        .distinct()
    )
    return (
        lines.withColumnsRenamed({"batch_id": "batch", "journal_id": "journal"})
        .unpivot(
            ["entry_date", "debit_amount", "credit_amount", "is_manual"],
            ["batch", "journal"],
            "level",
            "id",
        )
        .groupBy("level", col("id").alias("group_id"))
        .agg(
            count("*").alias("line_count"),
            F.sum("debit_amount").cast(MONEY_TYPE).alias("total_debits"),
            F.sum("credit_amount").cast(MONEY_TYPE).alias("total_credits"),
            (F.sum("debit_amount") - F.sum("credit_amount"))
            .cast(MONEY_TYPE)
            .alias("imbalance"),
            F.min("entry_date").alias("first_entry_date"),
            bool_or("is_manual").alias("has_manual_line"),
        )
        .where(F.abs("imbalance") > BALANCE_TOLERANCE)
    )


def gl_reversals(spark: SparkSession, source: str) -> DataFrame:
    """Build an audit report that validates each reversal against the original line it references.

    A valid reversal is the only one for its original, and posts the same amounts to the same account with debit and
    credit swapped. ``crosses_period`` flags reversals of a line from another month, which may already be closed.
    """
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .select(
            "entry_id",
            "reversal_of",
            "entry_date",
            "account_code",
            "debit_amount",
            "credit_amount",
        )
    )

    # Reversals are rare. Materialise them so Spark knows their size and can broadcast them to avoid a ledger shuffle.
    scratch_path = new_scratch_path(spark)
    lines.where(col("reversal_of").isNotNull()).distinct().write.parquet(scratch_path)
    reversals = spark.read.schema(lines.schema).parquet(scratch_path)
    referenced_lines = lines.join(
        reversals.select(col("reversal_of").alias("entry_id")), "entry_id", "left_semi"
    )
    originals = referenced_lines.select(
        col("entry_id").alias("reversal_of"),
        col("entry_date").alias("original_date"),
        col("account_code").alias("original_account"),
        col("debit_amount").alias("original_debit"),
        col("credit_amount").alias("original_credit"),
    ).distinct()
    # This side is already partitioned by the join key, but Spark can split a skewed key only after a new shuffle.
    reversed_lines = (
        reversals.groupBy("reversal_of")
        .count()
        .join(originals, "reversal_of", "left")
        .hint("rebalance")
    )

    offsets_original = (
        (col("account_code") == col("original_account"))
        & (col("debit_amount") == col("original_credit"))
        & (col("credit_amount") == col("original_debit"))
    )
    finding = (
        when(col("original_date").isNull(), "no_original")
        .when(col("count") > 1, "reversed_repeatedly")
        .when(~offsets_original, "does_not_cancel")
        .otherwise("cancels")
    )
    return reversals.join(reversed_lines, "reversal_of").select(
        *lines.columns,
        "original_date",
        finding.alias("finding"),
        (last_day("entry_date") != last_day("original_date")).alias("crosses_period"),
    )


def gl_hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up monthly movements and balances through the account and cost-centre hierarchies, to any depth.

    Each line is counted once per ancestor, even if the hierarchy has a cycle. A line with an unknown code is
    excluded from that hierarchy.
    """
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .select(
            "entry_id",
            "entry_date",
            "account_code",
            "cost_centre_code",
            "debit_amount",
            "credit_amount",
        )
        .distinct()
    )
    nodes = (
        spark.read.schema(schemas.REFERENCE_DATA_SCHEMA)
        .parquet(f"{source}/reference_data.parquet")
        .where(col("ref_type").isin("gl_account", "cost_centre"))
        .withColumnRenamed("ref_type", "tree")
    )

    node = struct("tree", "code")
    parent = struct("tree", col("parent_code").alias("code"))
    node_names = nodes.groupBy("tree", "code").agg(
        max_by("name", "ref_id").alias("name")
    )
    ancestors = (
        find_reachable_nodes(
            nodes.where(col("parent_code").isNotNull()).select(node, parent),
            nodes.select(node),
        )
        .select(
            "node.tree", "node.code", col("origin.code").alias("posted_to"), "depth"
        )
        .join(node_names, ["tree", "code"])
    )
    movements = (
        lines.groupBy(
            last_day("entry_date").alias("period_end_date"),
            col("account_code").alias("gl_account"),
            col("cost_centre_code").alias("cost_centre"),
        )
        .agg(
            F.sum("debit_amount").alias("debits"),
            F.sum("credit_amount").alias("credits"),
        )
        .unpivot(
            ["period_end_date", "debits", "credits"],
            ["gl_account", "cost_centre"],
            "tree",
            "posted_to",
        )
    )
    own_net = when(col("depth") == 0, col("debits") - col("credits")).otherwise(0)
    balance_window = Window.partitionBy("tree", "code").orderBy("period_end_date")
    return (
        movements.join(ancestors, ["tree", "posted_to"])
        .groupBy("tree", "code", "period_end_date", "name")
        .agg(
            F.sum("debits").cast(MONEY_TYPE).alias("total_debits"),
            F.sum("credits").cast(MONEY_TYPE).alias("total_credits"),
            F.sum(own_net).cast(MONEY_TYPE).alias("own_net"),
        )
        .withColumn(
            "closing_balance",
            F.sum(col("total_debits") - col("total_credits"))
            .over(balance_window)
            .cast(MONEY_TYPE),
        )
    )


def gl_trial_balance(spark: SparkSession, source: str) -> DataFrame:
    """Produce the trial balance by month and account type, with monthly subtotals and a grand total."""
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .select(
            "entry_id", "entry_date", "account_code", "debit_amount", "credit_amount"
        )
        .distinct()
    )

    rollup_level = (
        when(grouping("period_end_date") == 1, "total")
        .when(grouping("account_type") == 1, "period")
        .otherwise("detail")
    )
    return (
        lines.groupBy(last_day("entry_date").alias("period_end_date"), "account_code")
        .agg(
            count("*").alias("lines"),
            F.sum("debit_amount").alias("debit"),
            F.sum("credit_amount").alias("credit"),
        )
        .join(build_ledger_account_dimension(ref_data), "account_code", "left")
        .fillna({"account_type": "unknown"})
        .rollup("period_end_date", "account_type")
        .agg(
            rollup_level.alias("level"),
            F.sum("lines").alias("line_count"),
            F.sum("debit").cast(MONEY_TYPE).alias("total_debits"),
            F.sum("credit").cast(MONEY_TYPE).alias("total_credits"),
            (F.sum("debit") - F.sum("credit")).cast(MONEY_TYPE).alias("net_amount"),
        )
        .select(
            "level",
            "period_end_date",
            "account_type",
            "line_count",
            "total_debits",
            "total_credits",
            "net_amount",
        )
    )


def compute_daily_pnl(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate journal lines into daily P&L by ledger account and cost centre.

    ``amount`` is debits minus credits, so revenue is negative; ``presentation_amount`` shows it as positive.
    """
    amount = col("amount")
    return (
        lines.groupBy("entry_date", "account_code", "cost_centre_code")
        .agg(
            F.sum(col("debit_amount") - col("credit_amount"))
            .cast(MONEY_TYPE)
            .alias("amount")
        )
        .join(
            accounts.where(col("account_type").isin(*PNL_ACCOUNT_TYPES)), "account_code"
        )
        .select(
            col("entry_date").alias("report_date"),
            col("account_code").alias("gl_account_code"),
            "cost_centre_code",
            col("account_type").alias("category"),
            "subcategory",
            amount,
            when(col("account_type") == "revenue", -amount)
            .otherwise(amount)
            .alias("presentation_amount"),
            lit(REPORTING_CURRENCY).alias("currency"),
        )
    )


def rpt_daily_pnl(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the daily profit and loss by ledger account and cost centre."""
    target = target or new_scratch_path(spark)
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    pnl_accounts = build_ledger_account_dimension(ref_data).where(
        col("account_type").isin(*PNL_ACCOUNT_TYPES)
    )
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .join(pnl_accounts, "account_code", "left_semi")
        .select(
            "entry_id",
            "entry_date",
            "account_code",
            "cost_centre_code",
            "debit_amount",
            "credit_amount",
        )
        .distinct()
    )

    compute_daily_pnl(lines, pnl_accounts).write.mode("overwrite").parquet(
        f"{target}/rpt_daily_pnl"
    )
    return spark.read.parquet(f"{target}/rpt_daily_pnl")


def pnl_late_restatement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish daily P&L from on-time lines, merge in late-arriving lines, and return the restated rows.

    ``pnl_published`` is partitioned by day. The merge compares stored totals with totals recomputed from all lines
    and overwrites only the changed partitions. It is therefore idempotent and matches a full rebuild regardless of
    the timestamps on the new lines.
    """
    target = target or new_scratch_path(spark)
    table_path = f"{target}/pnl_published"
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    pnl_accounts = build_ledger_account_dimension(ref_data).where(
        col("account_type").isin(*PNL_ACCOUNT_TYPES)
    )
    lines = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .join(pnl_accounts, "account_code", "left_semi")
        .select(
            "entry_id",
            "entry_date",
            "account_code",
            "debit_amount",
            "credit_amount",
            "ingested_at",
        )
        .distinct()
    )

    # Materialise the daily on-time and late subtotals: they are much smaller than the input and are read twice.
    scratch_path = new_scratch_path(spark)
    deadline = col("entry_date").cast("timestamp_ntz") + lit(PUBLICATION_DELAY)
    lines.groupBy(
        col("entry_date").alias("report_date"),
        col("account_code").alias("gl_account_code"),
        (col("ingested_at") > deadline).alias("is_late"),
    ).agg(
        count("*").alias("lines"),
        F.sum(col("debit_amount") - col("credit_amount")).alias("amount"),
        F.max("ingested_at").alias("last_arrival"),
    ).write.parquet(
        scratch_path
    )

    # Repartition by date to write one file per day while spreading the days across tasks.
    subtotals = spark.read.parquet(scratch_path).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "report_date"
    )
    amount = col("amount")
    is_late = col("is_late")
    group_keys = ["report_date", "gl_account_code"]
    agg_exprs = [
        F.sum(when(~is_late, amount).otherwise(0))
        .cast(MONEY_TYPE)
        .alias("first_amount"),
        F.sum(when(is_late, col("lines")).otherwise(0)).alias("late_lines"),
        F.sum(when(is_late, amount).otherwise(0)).cast(MONEY_TYPE).alias("late_amount"),
        F.sum(amount).cast(MONEY_TYPE).alias("restated_amount"),
        F.max("last_arrival").alias("last_arrival"),
    ]
    on_time = subtotals.where(~is_late).groupBy(group_keys).agg(*agg_exprs)
    recomputed = subtotals.groupBy(group_keys).agg(*agg_exprs)
    on_time.write.mode("ignore").partitionBy("report_date").parquet(table_path)

    changed_rows = recomputed.join(
        spark.read.schema(recomputed.schema).parquet(table_path),
        recomputed.columns,
        "left_anti",
    )
    changed_days = [
        row.report_date
        for row in changed_rows.select("report_date").distinct().collect()
    ]
    restated = recomputed.where(col("report_date").isin(changed_days))
    restated.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic"
    ).partitionBy("report_date").parquet(table_path)
    return (
        spark.read.schema(recomputed.schema)
        .parquet(table_path)
        .where(col("late_lines") > 0)
        .select(recomputed.columns)
    )
