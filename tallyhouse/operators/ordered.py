"""Running aggregates and row numbers that avoid forcing a whole key or table into a single task.

Both operators range-partition the rows into slices of roughly equal size, compute within each slice, and carry
one value forward between slices. Range boundaries are sampled, so the slices are materialized to shared
storage before use. This ensures that later reads and retried tasks see the same partitioning.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.storage import new_scratch_path


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per key, including the current row.

    Each aggregate function must be able to merge its own partial results, like ``F.sum``, ``F.min`` and ``F.max``.
    Column types are preserved, so summed columns need a type wide enough to avoid overflow.
    """
    spark = df.sparkSession
    types = {field.name: field.dataType for field in df.schema}
    scratch_path = new_scratch_path(spark)
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "slice", spark_partition_id()
    )
    partitioned.write.parquet(scratch_path)
    partitioned = spark.read.schema(partitioned.schema).parquet(scratch_path)

    # When a key spans several slices, each later slice gets a carry row with the aggregate of the preceding ones.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        partitioned.groupBy(*keys, "slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .select(
            *keys,
            "slice",
            *(
                agg_fn(name).over(preceding_slices).cast(types[name]).alias(name)
                for name, agg_fn in aggregates.items()
            ),
            (count("*").over(preceding_slices) > 0).alias("is_carry"),
        )
        .where(col("is_carry"))
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(desc_nulls_last("is_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .repartitionById(
            int(spark.conf.get("spark.sql.shuffle.partitions")), col("slice")
        )
        .withColumns(
            {
                name: agg_fn(name).over(running_window).cast(types[name])
                for name, agg_fn in aggregates.items()
            }
        )
        .where(col("is_carry").isNull())
        .drop("slice", "is_carry")
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], id_column: str, after: int = 0
) -> DataFrame:
    """Prepend ``id_column`` with consecutive row numbers assigned by ``order``, starting at ``after`` + 1."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    partitioned = df.orderBy(*order).withColumns(
        {"slice": spark_partition_id(), id_column: monotonically_increasing_id()}
    )
    partitioned.write.parquet(scratch_path)
    partitioned = spark.read.schema(partitioned.schema).parquet(scratch_path)

    # IDs are consecutive within a slice, so each slice only needs an offset. There is one slice per shuffle
    # partition regardless of table size, which bounds the data collected and broadcast here.
    offsets, next_number = {}, after + 1
    for slice_no, first_id, row_count in sorted(
        partitioned.groupBy("slice").agg(F.min(id_column), count("*")).collect()
    ):
        offsets[slice_no] = next_number - first_id
        next_number += row_count
    offset_table = pa.table({"slice": list(offsets), "shift": list(offsets.values())})
    with_offsets = partitioned.join(
        broadcast(spark.createDataFrame(offset_table, "slice int, shift bigint")),
        "slice",
    )
    return with_offsets.select(
        (col(id_column) + col("shift")).alias(id_column), *df.columns
    )
