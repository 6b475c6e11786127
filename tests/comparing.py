"""Helpers for comparing Spark results with DuckDB and pure Python reference implementations."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import FEED_SCHEMAS

# Hash and model score columns that the reference SQL omits. They are covered by separate tests.
IGNORED_COLUMNS = {
    "dim_customer": ("customer_key",),
    "dim_account": ("account_key",),
    "fact_transactions": ("customer_key", "account_key", "product_key"),
    "fact_transactions_versioned": ("customer_key", "account_key"),
    "fact_gl_entries": ("gl_key",),
    "bridge_customer_account": ("customer_key", "account_key"),
    "mask_pii": ("full_name", "first_name", "last_name", "email"),
    "alert_triage_model": ("genuine_probability",),
    "credit_decision_model": ("approval_probability",),
    "credit_score_model": ("score",),
    "customer_segmentation_model": ("segment_no",),
    "unusual_activity_model": ("anomaly_score", "unusual_measure", "is_candidate"),
}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        path = Path(source, f"{feed}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(feed)
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _count_rows(table) -> Counter:
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(
    df: DataFrame, sql: str, source: str, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that ``df``, excluding ``ignored_columns``, has the same columns and rows as the DuckDB query result."""
    expected = connect_duckdb(source).sql(sql).to_arrow_table()
    actual = df.drop(*ignored_columns).toArrow()
    assert actual.column_names == expected.column_names
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j] + 1,
                    prev_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]
