"""Load-time checks: row counts, control totals and rule violations collected as observed metrics during a write.

Spark aggregates the metrics in the write tasks, so they need no extra scan or shuffle and describe exactly the rows
that were written. Only successful task attempts are counted. That guarantee applies only to the final stage of a
write, so the observation is attached after any shuffle or sort.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.operators.changes import merge_number
from tallyhouse.quality.checks import (
    SOURCE_TABLES,
    Rule,
    current_records,
    build_declared_rules,
)
from tallyhouse.sources import schemas
from tallyhouse.storage import glob_paths, new_scratch_path

ROW_COUNT = "row_count"
TOTAL_TYPE = "decimal(28,2)"

# Source tables copied with observed metrics, mapped to the columns summed for their control totals.
CHECKED_TABLES = {
    "customers": (),
    "accounts": ("opening_balance",),
    "transactions": ("amount",),
    "ledger_lines": ("debit_amount", "credit_amount"),
    "credit_scores": (),
    "alerts": ("trigger_amount",),
}

# A table's metrics by name: the row count, column sums and the violation count for each rule.
Metrics = dict[str, Decimal]


class ControlCheckError(RuntimeError):
    """Raised when loaded data violates a rule or does not reconcile with the stored data. Nothing is published."""


def build_load_rules() -> list[Rule]:
    """Build the rules declared by the source systems, plus rules for transaction amount, type and status."""
    amount = col("amount")
    txn_type = col("txn_type")
    status = col("status")
    return [
        *build_declared_rules(),
        Rule("nonzero_amount", "transactions", amount, amount != 0),
        Rule(
            "txn_type",
            "transactions",
            txn_type,
            txn_type.isin(*schemas.TRANSACTION_TYPES),
        ),
        Rule(
            "txn_status",
            "transactions",
            status,
            status.isin(*schemas.TRANSACTION_STATUSES),
        ),
    ]


def get_table_rules(table: str, rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules that apply to a source table or its feed."""
    return [rule for rule in rules if rule.table in (table, SOURCE_TABLES[table][0])]


def _build_aggregates(
    sum_columns: Sequence[str], rules: Sequence[Rule]
) -> list[Column]:
    aggregates = [
        (ROW_COUNT, count(lit(1))),
        *((column, coalesce(F.sum(column), lit(0))) for column in sum_columns),
        *((rule.name, count_if(~rule.holds)) for rule in rules),
    ]
    if len(dict(aggregates)) < len(aggregates):
        raise ValueError("every total and rule of a table needs a name of its own")
    return [expr.cast(TOTAL_TYPE).alias(name) for name, expr in aggregates]


def observe_write(
    df: DataFrame,
    write_fn: Callable[[DataFrame], None],
    sum_columns: Sequence[str] = (),
    rules: Sequence[Rule] = (),
) -> Metrics:
    """Write ``df`` with ``write_fn``, which must run a single action, and return the observed metrics."""
    observation = Observation()
    write_fn(df.observe(observation, *_build_aggregates(sum_columns, rules)))
    return observation.get


def compute_metrics(
    df: DataFrame, sum_columns: Sequence[str] = (), rules: Sequence[Rule] = ()
) -> Metrics:
    """Compute the same metrics as ``observe_write`` in a separate scan."""
    return df.agg(*_build_aggregates(sum_columns, rules)).first().asDict()


def write_and_verify(df: DataFrame, path: str, sum_columns: Sequence[str]) -> Metrics:
    """Write ``df`` to a new path, read it back, and raise if the row count or control totals do not match."""
    written = observe_write(
        df, lambda observed_df: observed_df.write.parquet(path), sum_columns
    )
    stored = compute_metrics(
        df.sparkSession.read.schema(df.schema).parquet(path), sum_columns
    )
    if mismatches := [
        f"{name} is {stored[name]}, not {value}"
        for name, value in written.items() - stored.items()
    ]:
        raise ControlCheckError(
            f"{path} does not hold what was written: {'; '.join(sorted(mismatches))}"
        )
    return written


def metrics_to_dataframe(
    spark: SparkSession, metrics: Mapping[str, Metrics]
) -> DataFrame:
    """Convert per-table metrics to a DataFrame with columns ``table_name``, ``measure`` and ``value``."""
    schema = pa.schema(
        {
            "table_name": pa.string(),
            "measure": pa.string(),
            "value": pa.decimal128(28, 2),
        }
    )
    rows = [
        dict(zip(schema.names, (table, *item)))
        for table, values in metrics.items()
        for item in values.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def dq_load_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_broken_pct: Decimal = Decimal(2),
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Copy the main source tables, collecting row counts, control totals and violation counts during the writes.

    Each copy is a new snapshot of ``checked_<table>``. It is published only if no rule is violated by more
    than ``max_broken_pct`` percent of its rows; otherwise readers keep using the previous snapshot. Metrics are
    written to ``load_check_results``.
    """
    target = target or new_scratch_path(spark)
    rules = build_load_rules() if rules is None else rules
    snapshot_number = (
        max(
            map(merge_number, glob_paths(spark, f"{target}/checked_*/snapshot=*")),
            default=0,
        )
        + 1
    )

    def copy_table(table: str) -> DataFrame:
        df = current_records(spark, source, table)
        table_rules = get_table_rules(table, rules)
        snapshot_path = f"{target}/checked_{table}/snapshot={snapshot_number:08d}"

        def write_without_success_marker(observed_df: DataFrame) -> None:
            observed_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(snapshot_path)

        metrics = observe_write(
            df, write_without_success_marker, CHECKED_TABLES[table], table_rules
        )
        failed = [
            rule.name
            for rule in table_rules
            if 100 * metrics[rule.name] > max_broken_pct * metrics[ROW_COUNT]
        ]
        if not failed:
            # An empty append writes the _SUCCESS marker, which tells readers the snapshot is complete.
            df.limit(0).write.mode("append").parquet(snapshot_path)
        return metrics_to_dataframe(spark, {table: metrics}).withColumn(
            "passed", ~col("measure").isin(failed)
        )

    with ThreadPoolExecutor(len(CHECKED_TABLES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_table), table)
            for table in CHECKED_TABLES
        ]
    results = reduce(DataFrame.union, [future.result() for future in futures])
    results.coalesce(1).write.parquet(
        f"{target}/load_check_results/load={snapshot_number}"
    )
    return results
