"""Merge-on-read keyed tables, where each merge writes only the changed rows.

Each merge adds a ``change=<number>`` folder, and readers take the latest row per key. Periodically, a merge also
compacts all current rows into ``snapshot=<number>``, after which readers skip earlier folders. A folder is visible
only once Spark has committed it, so an interrupted merge leaves the table unchanged. Every folder is sorted by
key, so a merge that looks up a few keys can skip most of the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tallyhouse.operators.clustering import write_clustered
from tallyhouse.storage import list_committed_paths

CHANGES_PER_SNAPSHOT = 20


def merge_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def list_active_folders(
    spark: SparkSession, table: str, before: int | None = None
) -> list[str]:
    """List the latest snapshot and later change folders, optionally considering only merges numbered below ``before``."""
    snapshots, changes = (
        [
            path
            for path in list_committed_paths(spark, f"{table}/{kind}=*")
            if before is None or merge_number(path) < before
        ]
        for kind in ("snapshot", "change")
    )
    snapshot_no = merge_number(snapshots[-1]) if snapshots else -1
    return snapshots[-1:] + [
        path for path in changes if merge_number(path) > snapshot_no
    ]


def current_rows(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key from the active folders' change log, unless that row is marked ``is_deleted``."""
    recency = row_number().over(Window.partitionBy(*key).orderBy(desc("change_no")))
    latest = (
        change_log.withColumn("recency", recency)
        .where(col("recency") == 1)
        .drop("recency", "change_no")
    )
    return (
        latest.where(~col("is_deleted")).drop("is_deleted")
        if "is_deleted" in latest.columns
        else latest
    )


def apply_corrections(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the current rows of a rarely updated table, skipping the window for unchanged rows (``change_no`` 0)."""
    corrections = change_log.where(col("change_no") > 0)
    unchanged = (
        change_log.where(col("change_no") == 0)
        .join(corrections, key, "left_anti")
        .drop("change_no")
    )
    return current_rows(corrections, key).unionByName(unchanged)


def write_change_set(
    changes: DataFrame,
    table: str,
    key: Sequence[str],
    change_no: int,
    leading: Sequence[str] = (),
) -> None:
    """Write one merge's changed rows, and a snapshot if one is due. Rerunning the latest merge overwrites it.

    Rows are sorted by the ``leading`` columns and then by the key.
    """
    spark = changes.sparkSession
    sort_columns = [*leading, *key]
    change_set = changes.withColumn("change_no", lit(change_no).cast("bigint"))
    write_clustered(change_set, f"{table}/change={change_no:08d}", sort_columns)
    if change_no % CHANGES_PER_SNAPSHOT == CHANGES_PER_SNAPSHOT - 1:
        folders = [
            *list_active_folders(spark, table, before=change_no),
            f"{table}/change={change_no:08d}",
        ]
        compacted = current_rows(
            spark.read.schema(change_set.schema).parquet(*folders), key
        )
        metadata_columns = {
            "change_no": lit(change_no).cast("bigint"),
            "is_deleted": lit(False),
        }
        snapshot = compacted.withColumns(metadata_columns).select(change_set.columns)
        write_clustered(snapshot, f"{table}/snapshot={change_no:08d}", sort_columns)
