"""The full warehouse build in four resumable steps: staging, dimensions, facts and marts.

Each step reads the output of earlier steps and returns its own tables, which are independent of each other and are
therefore written concurrently. The core load is a reduced version of the same four steps. It builds only the two
facts, their dimensions and the daily profit and loss, for nights when finance cannot wait for the full load.
"""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.defaults import BATCH_DATE
from tallyhouse.finance import ledger, regulatory
from tallyhouse.operators.changes import merge_number
from tallyhouse.operators.clustering import write_clustered
from tallyhouse.plans.runs import list_completed_runs
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import (
    list_committed_paths,
    glob_paths,
    new_scratch_path,
    scratch_root,
)
from tallyhouse.warehouse import dimensions, facts, marts
from tallyhouse.warehouse.staging import get_partition_columns, build_staging_tables

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]
Step = Callable[[SparkSession, str, str, date], Tables]

PARTITION_COLUMNS = {
    "stg_transactions": ["month_key"],
    "stg_gl_entries": ["month_key"],
    "fact_transactions": ["month_key"],
    "fact_gl_entries": ["month_key"],
    "rpt_product_performance": ["report_month"],
}
SORT_COLUMNS = {
    "dim_account": dimensions.OWNER_SORT_COLUMNS,
    "fact_transactions": facts.TRANSACTION_SORT_COLUMNS,
    "fact_gl_entries": facts.LEDGER_SORT_COLUMNS,
}

# The only columns read for a table's row count and control total. Missing columns are read as null.
CONTROL_COLUMNS_SCHEMA = (
    "amount decimal(18,2), debit_amount decimal(18,2), credit_amount decimal(18,2)"
)

LOAD_LOG_SCHEMA = """
    batch_date date, run_no int, step int, step_name string, outcome string, seconds double, tables array<string>"""


class StepFailed(RuntimeError):
    """Raised when a load step fails. The message names the step to resume from."""


def staging_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Step 1: stage the feeds, removing duplicates and superseded versions once for all downstream steps."""
    tables = build_staging_tables(spark, source, batch_date)
    return {
        table: df.withColumns(get_partition_columns(table))
        for table, df in tables.items()
    }


def dimension_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Step 2: build the dimensions from staging, extending the date dimension to cover the years around the batch."""
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    customers = spark.read.parquet(f"{target}/stg_customers")
    contacts = spark.read.parquet(f"{target}/stg_contacts")
    scores = spark.read.parquet(f"{target}/stg_credit_scores")
    assessments = spark.read.parquet(f"{target}/stg_risk_assessments")
    accounts = spark.read.parquet(f"{target}/stg_accounts")
    first_day = min(dimensions.CALENDAR_START, date(batch_date.year - 1, 1, 1))
    last_day = max(dimensions.CALENDAR_END, date(batch_date.year + 1, 12, 31))
    return {
        "dim_date": dimensions.build_date_dimension(spark, first_day, last_day),
        "dim_product": dimensions.build_product_dimension(reference_data).withColumn(
            "last_action", lit("inserted")
        ),
        "dim_customer": dimensions.build_customer_dimension(
            customers, contacts, scores, assessments
        ),
        "dim_account": dimensions.build_account_dimension(accounts, reference_data),
        "dim_geography": dimensions.build_geography_dimension(customers),
    }


def fact_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Step 3: build the fact and bridge tables, resolving keys against the stored dimensions."""
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{target}/stg_transactions"
    )
    ledger_lines = spark.read.schema(schemas.LEDGER_SCHEMA).parquet(
        f"{target}/stg_gl_entries"
    )
    accounts = spark.read.parquet(f"{target}/dim_account")
    customers = spark.read.parquet(f"{target}/dim_customer")
    products = spark.read.parquet(f"{target}/dim_product")

    account_keys = facts.resolve_account_keys(accounts, customers, products)
    return {
        "fact_transactions": facts.build_transaction_fact(transactions, account_keys),
        "fact_gl_entries": facts.build_ledger_fact(
            ledger_lines, dimensions.build_ledger_account_dimension(reference_data)
        ),
        "bridge_customer_account": facts.build_customer_account_bridge(account_keys),
    }


def mart_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Step 4: build the marts from the stored facts and dimensions, as of the day before the batch."""
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    crm = spark.read.schema(schemas.CRM_SCHEMA).parquet(f"{source}/crm_records.parquet")
    risk = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
    )
    staged_accounts = spark.read.parquet(f"{target}/stg_accounts")
    alerts = spark.read.parquet(f"{target}/stg_aml_alerts")
    customers = spark.read.parquet(f"{target}/dim_customer")
    accounts = spark.read.parquet(f"{target}/dim_account")
    ledger_lines = spark.read.schema(facts.LEDGER_AMOUNTS_SCHEMA).parquet(
        f"{target}/fact_gl_entries"
    )

    # Materialise daily activity per account once, as four marts share it. Some also include accounts that the fact
    # table excludes for a missing customer or product, whose transactions exist only in staging.
    scratch_path = new_scratch_path(spark)
    unmatched_accounts = staged_accounts.join(
        spark.read.parquet(f"{target}/bridge_customer_account"),
        "account_id",
        "left_anti",
    )
    unmatched_accounts.select("account_id").write.parquet(f"{scratch_path}/left_out")
    fact_transactions = (
        spark.read.schema(facts.TRANSACTION_AMOUNTS_SCHEMA)
        .parquet(f"{target}/fact_transactions")
        .drop("month_key")
    )
    (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{target}/stg_transactions")
        .join(spark.read.parquet(f"{scratch_path}/left_out"), "account_id", "left_semi")
        .select(fact_transactions.columns)
        .union(fact_transactions)
        .groupBy(
            "account_id", "txn_date", "status", (col("amount") > 0).alias("is_credit")
        )
        .agg(
            count("*").alias("txn_count"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount"),
        )
        .write.parquet(f"{scratch_path}/activity")
    )
    activity = spark.read.parquet(f"{scratch_path}/activity")

    report_date = batch_date - timedelta(days=1)
    opening_balances = staged_accounts.select(
        "account_id", "product_id", "opening_balance"
    )
    holdings = accounts.withColumnRenamed("account_status", "status").join(
        opening_balances, "account_id"
    )
    movements = activity.where(col("status") == "completed")
    complaints = crm.where(col("record_type") == "complaint")
    chart_of_accounts = dimensions.build_ledger_account_dimension(reference_data)
    capital_dates = regulatory.get_capital_dates(report_date)
    balances = regulatory.compute_ledger_balances(
        ledger_lines, chart_of_accounts, capital_dates
    )
    return {
        "rpt_customer_360": marts.build_customer_360(
            customers, holdings, activity, alerts, complaints, report_date
        ),
        "rpt_daily_pnl": ledger.compute_daily_pnl(ledger_lines, chart_of_accounts),
        "rpt_aml_summary": marts.build_aml_summary(
            alerts, risk.where(col("record_type") == "aml_case")
        ),
        "rpt_product_performance": marts.build_product_performance(
            holdings, movements, report_date
        ),
        "rpt_liquidity_coverage": regulatory.compute_liquidity_coverage(
            treasury, staged_accounts, movements
        ),
        "rpt_regulatory_capital": regulatory.compute_capital_adequacy(
            balances, capital_dates
        ),
        "rpt_arrears_ageing": marts.build_arrears_ageing(
            holdings, movements, report_date
        ),
    }


def core_staging_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Stage only the core banking and ledger feeds for the core load."""
    tables = staging_step(spark, source, target, batch_date)
    return {
        name: tables[name]
        for name in (
            "stg_customers",
            "stg_accounts",
            "stg_transactions",
            "stg_gl_entries",
        )
    }


def core_dimension_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Build the core load's dimensions. CRM and risk data are not staged, so they are read from the source."""
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    crm = spark.read.schema(schemas.CRM_SCHEMA).parquet(f"{source}/crm_records.parquet")
    risk = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    return {
        "dim_customer": dimensions.build_customer_dimension(
            spark.read.parquet(f"{target}/stg_customers"),
            crm.where(col("record_type") == "contact"),
            risk.where(col("record_type") == "credit_score"),
            risk.where(col("record_type") == "assessment"),
        ),
        "dim_account": dimensions.build_account_dimension(
            spark.read.parquet(f"{target}/stg_accounts"), reference_data
        ),
    }


def core_fact_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Build the core load's facts, without the bridge. It stores no product dimension, so products come from the source."""
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{target}/stg_transactions"
    )
    ledger_lines = spark.read.schema(schemas.LEDGER_SCHEMA).parquet(
        f"{target}/stg_gl_entries"
    )
    accounts = spark.read.parquet(f"{target}/dim_account")
    customers = spark.read.parquet(f"{target}/dim_customer")

    account_keys = facts.resolve_account_keys(
        accounts, customers, dimensions.build_product_dimension(reference_data)
    )
    return {
        "fact_transactions": facts.build_transaction_fact(transactions, account_keys),
        "fact_gl_entries": facts.build_ledger_fact(
            ledger_lines, dimensions.build_ledger_account_dimension(reference_data)
        ),
    }


def core_mart_step(
    spark: SparkSession, source: str, target: str, batch_date: date
) -> Tables:
    """Build the daily profit and loss, the core load's only mart."""
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    ledger_lines = spark.read.schema(facts.LEDGER_AMOUNTS_SCHEMA).parquet(
        f"{target}/fact_gl_entries"
    )
    return {
        "rpt_daily_pnl": ledger.compute_daily_pnl(
            ledger_lines, dimensions.build_ledger_account_dimension(reference_data)
        )
    }


FULL_LOAD_STEPS = {
    "staging": staging_step,
    "dimensions": dimension_step,
    "facts": fact_step,
    "marts": mart_step,
}
CORE_LOAD_STEPS = {
    "staging": core_staging_step,
    "dimensions": core_dimension_step,
    "facts": core_fact_step,
    "marts": core_mart_step,
}


def get_completed_steps(
    spark: SparkSession, target: str, batch_date: date
) -> dict[int, Row]:
    """Return the log entry of each step completed for the batch. The log has few rows per run, so it is safe to collect.

    Rerunning a step, or starting it for another batch, invalidates that step and all later ones.
    """
    entries = (
        spark.read.schema(LOAD_LOG_SCHEMA)
        .parquet(*list_committed_paths(spark, f"{target}/load_log"))
        .collect()
    )
    completed_steps = {}
    for entry in sorted(
        entries,
        key=lambda entry: (entry.run_no, entry.step, entry.outcome != "started"),
    ):
        completed_steps = {
            step: previous_entry
            for step, previous_entry in completed_steps.items()
            if step < entry.step
        }
        if entry.outcome == "finished" and entry.batch_date == batch_date:
            completed_steps[entry.step] = entry
    return completed_steps


def replace_table(target: str, table: str, rows: DataFrame) -> None:
    if table in SORT_COLUMNS:
        write_clustered(
            rows,
            f"{target}/{table}",
            SORT_COLUMNS[table],
            PARTITION_COLUMNS.get(table, []),
        )
    else:
        rows.write.parquet(
            f"{target}/{table}",
            mode="overwrite",
            partitionBy=PARTITION_COLUMNS.get(table),
        )


def run_steps(
    spark: SparkSession,
    source: str,
    target: str,
    batch_date: date,
    steps: Mapping[str, Step],
    start_step: int = 1,
) -> None:
    """Run the steps from ``start_step`` on, overwriting their tables and appending each outcome to ``load_log``."""
    entries = spark.read.schema(LOAD_LOG_SCHEMA).parquet(
        *list_committed_paths(spark, f"{target}/load_log")
    )
    run_no = (entries.agg(F.max("run_no")).first()[0] or 0) + 1

    def log_step(
        step_no: int, step_name: str, outcome: str, seconds: float, tables: list[str]
    ) -> None:
        log.info("step %d (%s) %s after %.1f s", step_no, step_name, outcome, seconds)
        values = [
            [value]
            for value in (
                batch_date,
                run_no,
                step_no,
                step_name,
                outcome,
                seconds,
                tables,
            )
        ]
        entry = spark.createDataFrame(
            pa.table(values, names=entries.columns), LOAD_LOG_SCHEMA
        )
        entry.write.mode("append").parquet(f"{target}/load_log")

    for step_no, step_name in enumerate(list(steps)[start_step - 1 :], start_step):
        # If the application crashes without logging a failure, this entry shows that tables may be partly overwritten.
        if step_no == start_step:
            log_step(step_no, step_name, "started", 0.0, [])
        start_time = time.monotonic()
        try:
            tables = steps[step_name](spark, source, target, batch_date)
            with ThreadPoolExecutor(len(tables)) as pool:
                futures = [
                    pool.submit(
                        inheritable_thread_target(spark)(replace_table), target, *table
                    )
                    for table in tables.items()
                ]
            for future in futures:
                future.result()
        except Exception as error:
            log_step(step_no, step_name, "failed", time.monotonic() - start_time, [])
            raise StepFailed(
                f"step {step_no} ({step_name}) failed; fix the cause and resume from step {step_no}"
            ) from error
        log_step(
            step_no, step_name, "finished", time.monotonic() - start_time, list(tables)
        )


def compute_control_totals(
    spark: SparkSession, target: str, tables: list[str]
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each stored table, and ``amount_total`` for those with amounts."""
    totals = []
    for table in tables:
        if table in ("stg_transactions", "fact_transactions", "rpt_daily_pnl"):
            amount_total = coalesce(F.sum("amount"), lit(0))
        elif table in ("stg_gl_entries", "fact_gl_entries"):
            amount_total = coalesce(
                F.sum(col("debit_amount") - col("credit_amount")), lit(0)
            )
        else:
            amount_total = lit(None)
        df = spark.read.schema(CONTROL_COLUMNS_SCHEMA).parquet(f"{target}/{table}")
        totals.append(df.agg(lit(table), count("*"), amount_total.cast(MONEY_TYPE)))
    return reduce(DataFrame.union, totals).toDF(
        "table_name", "row_count", "amount_total"
    )


def create_tables(
    spark: SparkSession, target: str, steps: Mapping[str, Step]
) -> list[str]:
    """Create any missing tables with no rows, deriving their schemas by running the steps on empty feeds."""
    empty_source = new_scratch_path(spark)
    for feed, schema in schemas.FEED_SCHEMAS.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            f"{empty_source}/{feed}.parquet"
        )
    table_names = []
    for step in steps.values():
        for table, df in step(spark, empty_source, target, BATCH_DATE).items():
            df.limit(0).write.mode("ignore").parquet(f"{target}/{table}")
            table_names.append(table)
    return table_names


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_date: date = BATCH_DATE,
    schema_only: bool = False,
    core_only: bool = False,
) -> DataFrame:
    """Build the warehouse, reporting on the day before ``batch_date``, and return each table's row count.

    With ``schema_only``, the source is not read and only the missing tables are created, with no rows.
    """
    target = target or new_scratch_path(spark)
    steps = CORE_LOAD_STEPS if core_only else FULL_LOAD_STEPS
    if schema_only:
        tables = create_tables(spark, target, steps)
    else:
        run_steps(spark, source, target, batch_date, steps)
        tables = [
            table
            for entry in get_completed_steps(spark, target, batch_date).values()
            for table in entry.tables
        ]

    table_name = col("table_name")
    layer = (
        when(table_name.startswith("stg_"), "staging")
        .when(table_name.startswith("rpt_"), "reporting")
        .otherwise("core")
    )
    return compute_control_totals(spark, target, tables).select(
        layer.alias("layer"), table_name, "row_count"
    )


def warehouse_resume(
    spark: SparkSession,
    source: str,
    target: str,
    batch_date: date = BATCH_DATE,
    start_step: int | None = None,
    core_only: bool = False,
) -> DataFrame:
    """Resume a load from ``start_step``, by default the first incomplete one, and return each table's control totals.

    The tables of earlier steps are left untouched, and those of the resumed step are fully overwritten.
    """
    first_incomplete_step = len(get_completed_steps(spark, target, batch_date)) + 1
    if start_step and start_step > first_incomplete_step:
        raise ValueError(
            f"step {first_incomplete_step} has not finished for {batch_date}; start from there"
        )
    run_steps(
        spark,
        source,
        target,
        batch_date,
        CORE_LOAD_STEPS if core_only else FULL_LOAD_STEPS,
        start_step or first_incomplete_step,
    )

    reports = [
        compute_control_totals(spark, target, entry.tables).select(
            "table_name",
            lit(entry.step).alias("step"),
            lit(entry.run_no).alias("completed_by_run"),
            "row_count",
            "amount_total",
        )
        for entry in get_completed_steps(spark, target, batch_date).values()
    ]
    return reduce(DataFrame.unionByName, reports)


def unused_folders(spark: SparkSession, target: str) -> DataFrame:
    """List the folders that no job reads any more, for a retention job to expire.

    Each table retains its latest snapshot, plus the previous one and the changes since, in case the batch that wrote
    the latest is replayed. It also retains the current release, the previous one, and any newer ones. Scratch folders
    of other applications are listed under the name 'scratch'; expire one only after its application has ended.
    """
    snapshots = {}
    for path in list_committed_paths(spark, f"{target}/*/snapshot=*"):
        snapshots.setdefault(path.split("/")[-2], []).append(path)
    unused = [
        (table, path) for table, paths in snapshots.items() for path in paths[:-2]
    ]
    for path in list_committed_paths(spark, f"{target}/*/change=*"):
        table = path.split("/")[-2]
        if any(
            merge_number(path) <= merge_number(snapshot)
            for snapshot in snapshots.get(table, [])[:-1]
        ):
            unused.append((table, path))

    completed_runs = list_completed_runs(spark, target)
    releases = {}
    for path in glob_paths(spark, f"{target}/*/release=*"):
        releases.setdefault(path.split("/")[-2], {})[merge_number(path)] = path
    for table, paths in releases.items():
        retained_runs = sorted(paths.keys() & completed_runs)[-2:]
        unused += [
            (table, paths[run_no])
            for run_no in paths
            if retained_runs
            and run_no < retained_runs[-1]
            and run_no not in retained_runs
        ]

    current_app_folder = f"tallyhouse-{spark.sparkContext.applicationId}"
    scratch_paths = glob_paths(spark, f"{scratch_root(spark)}/tallyhouse-*")
    unused += [
        ("scratch", path)
        for path in scratch_paths
        if not path.endswith(current_app_folder)
    ]
    listing = pa.table(
        {
            "table_name": [table for table, _ in unused],
            "folder": [path for _, path in unused],
        }
    )
    return spark.createDataFrame(listing, "table_name string, folder string")
