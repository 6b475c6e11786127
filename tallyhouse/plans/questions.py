"""Read-only ad hoc SQL over the feeds and the warehouse tables, with a row limit on every result."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tallyhouse.compliance.investigations import ALERT_KEY
from tallyhouse.operators.changes import (
    apply_corrections,
    current_rows,
    list_active_folders,
    merge_number,
)
from tallyhouse.plans.runs import list_completed_runs
from tallyhouse.plans.star_updates import DAILY_BALANCE_KEY
from tallyhouse.quality.checks import SOURCE_TABLES, current_records
from tallyhouse.sources import schemas
from tallyhouse.storage import list_committed_paths
from tallyhouse.streaming.feeds import BALANCE_KEY, SESSION_KEY, WINDOW_KEY

# Tables stored as changelogs, mapped to their upsert keys.
CHANGELOG_TABLE_KEYS = {
    "alert_windows": WINDOW_KEY,
    "alerts_current": ALERT_KEY,
    "balances_current": BALANCE_KEY,
    "balances_keyed": BALANCE_KEY,
    "interaction_sessions": SESSION_KEY,
}

ROW_LIMIT = 500

READ_QUERY_PATTERN = re.compile(r"\s*(SELECT|WITH)\b", re.IGNORECASE)
WRITE_KEYWORD_PATTERN = re.compile(
    r"\b(INSERT|UPDATE|DELETE|DROP|ALTER|TRUNCATE|CREATE)\b", re.IGNORECASE
)

# String literals. Comments and quoted identifiers are matched only so that a quote inside them does not start a literal.
QUOTED_TEXT_PATTERN = re.compile(
    r"""(?P<other> --[^\r\n]* | /\*.*?\*/ | `[^`]*` )
        | \br'[^']*' | \br"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*"
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)


@dataclass(frozen=True)
class StatementResult:
    """The outcome of one SQL statement: 'ok' with its rows, or 'refused' or 'error' with a message."""

    outcome: str
    columns: Sequence[str] = ()
    rows: Sequence[Row] = ()
    truncated: bool | None = None
    message: str | None = None


def get_rejection_reason(statement: str) -> str | None:
    """Return why the statement is rejected, or None if it is allowed. Keywords inside string literals are ignored."""
    if not READ_QUERY_PATTERN.match(statement):
        return "only SELECT and WITH statements are allowed"
    if keyword_match := WRITE_KEYWORD_PATTERN.search(
        QUOTED_TEXT_PATTERN.sub(lambda match: match["other"] or " ", statement)
    ):
        return f"{keyword_match[0].upper()} is not allowed"
    return None


def resolve_table_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Map each warehouse table to the path to read: its root folder, latest snapshot or current release."""
    completed_runs = list_completed_runs(spark, target)
    table_paths = {
        path.split("/")[-1]: path for path in list_committed_paths(spark, f"{target}/*")
    }
    for path in list_committed_paths(spark, f"{target}/*/*=*"):
        table, partition = path.split("/")[-2:]
        if not partition.startswith("release=") or merge_number(path) in completed_runs:
            table_paths[table] = (
                path
                if partition.startswith(("snapshot=", "release="))
                else f"{target}/{table}"
            )
    return table_paths


def read_warehouse_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read the current rows of a warehouse table, regardless of its storage layout."""
    if table in CHANGELOG_TABLE_KEYS:
        return current_rows(
            spark.read.parquet(*list_active_folders(spark, f"{target}/{table}")),
            CHANGELOG_TABLE_KEYS[table],
        )
    df = spark.read.parquet(resolve_table_paths(spark, target)[table])
    if table == "fact_daily_balances" and "change_no" in df.columns:
        return apply_corrections(df, DAILY_BALANCE_KEY)
    return (
        df.where(col("run").isin(list_completed_runs(spark, target)))
        if "run" in df.columns
        else df
    )


def run_statements(
    spark: SparkSession,
    source: str,
    statements: Sequence[str],
    target: str | None = None,
    row_limit: int = ROW_LIMIT,
) -> list[StatementResult]:
    """Run SQL statements that reference the feeds, the source tables and any tables under ``target`` by name.

    Write statements are rejected, a failing statement does not affect the others, and each result is capped at
    ``row_limit`` rows. This guards against accidental damage; it is no substitute for access control.
    """
    # Use a separate session to isolate the temp views from the caller's.
    session = spark.newSession()
    table_paths = resolve_table_paths(session, target) if target else {}

    results = []
    for statement in statements:
        if reason := get_rejection_reason(statement):
            results.append(StatementResult("refused", message=reason))
            continue
        try:
            # Reading a table triggers a file listing, so register only the tables that the statement mentions.
            for name in set(re.findall(r"\w+", statement.lower())):
                if name in table_paths:
                    read_warehouse_table(session, target, name).createOrReplaceTempView(
                        name
                    )
                elif name in SOURCE_TABLES or name in schemas.FEED_SCHEMAS:
                    current_records(session, source, name).createOrReplaceTempView(name)
            # Wrapping the statement in a subquery keeps it read-only, even if the keyword check missed something.
            df = session.sql(f"SELECT * FROM (\n{statement.rstrip().rstrip(';')}\n)")
            rows = df.take(row_limit + 1)
            results.append(
                StatementResult(
                    "ok", df.columns, rows[:row_limit], truncated=len(rows) > row_limit
                )
            )
        except (PySparkException, Py4JJavaError) as error:
            results.append(StatementResult("error", message=str(error)))
    return results


def summarise_results(
    spark: SparkSession, results: Sequence[StatementResult]
) -> DataFrame:
    """Return one row per statement with its outcome, its row count and whether the result was truncated."""
    summary = pa.table(
        {
            "statement_no": range(1, len(results) + 1),
            "outcome": [result.outcome for result in results],
            "row_count": [
                len(result.rows) if result.outcome == "ok" else None
                for result in results
            ],
            "truncated": [result.truncated for result in results],
        }
    )
    return spark.createDataFrame(
        summary, "statement_no int, outcome string, row_count int, truncated boolean"
    )
