"""Parquet tables clustered by key, which speeds up key lookups through data skipping.

Rows are range-partitioned by key and sorted within each write task. Parquet stores min/max statistics for every
row group and page, so a lookup of a few keys skips nearly all of them. A skewed key spans several ranges,
provided that a finer-grained column follows it in the sort order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

# Parquet writer options. Readers skip whole row groups, then whole pages within the remaining row groups.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": "131072",
    "parquet.page.row.count.limit": "512",
}

# A filter on more keys than this would cost more to plan than it saves.
MAX_FILTER_KEYS = 500

# IN lists up to this length are pushed down to Parquet value by value. Longer lists are pruned only by range.
KEYS_PER_IN_LIST = 10

# Sorting this many fact table rows takes about 200 MB per task.
ROWS_PER_TASK = 1_000_000


def estimate_sort_tasks(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed to sort ``row_count`` rows in memory, or None if default parallelism is enough.

    Spark sizes tasks by compressed input bytes, which underestimates tasks that expand their input into more rows.
    """
    tasks = math.ceil(row_count / ROWS_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def range_partition_and_sort(
    df: DataFrame, order: Sequence[str | Column], tasks: int | None = None
) -> DataFrame:
    """Range-partition by ``order``, with one partition per task, and sort within each partition."""
    partitioned = (
        df.repartitionByRange(tasks, *order) if tasks else df.repartitionByRange(*order)
    )
    return partitioned.sortWithinPartitions(*order)


def write_clustered(
    df: DataFrame,
    table: str,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    tasks: int | None = None,
) -> None:
    """Overwrite the table with ``df``, sorted by ``order`` within each table partition.

    The partition columns come first in the range partitioning, so each task writes to few table partitions.
    The file count is therefore roughly tasks plus partitions rather than tasks times partitions.
    """
    writer = range_partition_and_sort(df, [*partition_by, *order], tasks).write.options(
        **DATA_SKIPPING_OPTIONS
    )
    writer.mode("overwrite").partitionBy(*partition_by).parquet(table)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, because a long chain would overflow Spark's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def build_key_filter(keys: DataFrame) -> Column:
    """Build a data-skipping predicate for a clustered table from a single-column DataFrame of keys.

    Above ``MAX_FILTER_KEYS`` distinct values it is always true, so it can pre-filter a join but never replace it.
    """
    (column,) = keys.columns
    values = sorted(
        row[0] for row in keys.dropna().distinct().take(MAX_FILTER_KEYS + 1)
    )
    if len(values) > MAX_FILTER_KEYS:
        return lit(True)
    offsets = range(0, len(values), KEYS_PER_IN_LIST)
    return any_of(
        [
            col(column).isin(values[offset : offset + KEYS_PER_IN_LIST])
            for offset in offsets
        ]
    )
