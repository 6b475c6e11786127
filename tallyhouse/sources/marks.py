"""Incremental loading with high-water marks and detection of late-arriving rows.

A high-water mark on ingestion time finds new rows cheaply, but misses rows that land after it has advanced past them.
Each load therefore stores a checksum of the ids per ingestion date, which the next load verifies up to its mark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, xxhash64


def compute_daily_checksums(df: DataFrame, *key_columns: str) -> DataFrame:
    """Compute a ``checksum`` of the key columns for each ingestion ``day``, independent of row order."""
    checksum = F.sum(xxhash64(*key_columns).cast("decimal(19,0)"))
    return df.groupBy(to_date("ingested_at").alias("day")).agg(
        checksum.alias("checksum")
    )


def select_incremental_rows(
    df: DataFrame,
    is_behind_mark: Column,
    loaded_ids: DataFrame,
    checksum_path: str,
    previous_path: str | None = None,
) -> DataFrame:
    """Return rows past the high-water mark, plus earlier rows missing from the single-column ``loaded_ids``.

    Ids are compared only for days whose checksum differs from the one in ``previous_path``; usually there are none.
    Checksums for the next load are written to ``checksum_path``. They are computed before the rows are read, so a
    row that lands in between triggers a recheck in the next load instead of being missed.
    """
    checksums = compute_daily_checksums(df, *loaded_ids.columns)
    checksums.coalesce(1).write.mode("overwrite").parquet(checksum_path)
    if previous_path is None:
        return df

    previous_checksums = df.sparkSession.read.schema(checksums.schema).parquet(
        previous_path
    )
    mismatches = compute_daily_checksums(
        df.where(is_behind_mark), *loaded_ids.columns
    ).subtract(previous_checksums)
    changed_days = [row.day for row in mismatches.collect()]
    late_candidates = df.where(
        is_behind_mark & to_date("ingested_at").isin(changed_days)
    )
    return df.where(~is_behind_mark).unionByName(
        late_candidates.join(loaded_ids, loaded_ids.columns, "left_anti")
    )
