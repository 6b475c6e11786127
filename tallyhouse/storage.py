"""Shared storage helpers for scratch paths, committed write detection, partition overwrites and model versions."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate results: ``spark.checkpoint.dir``, or else a folder of Spark's warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (
        root.rstrip("/")
        if root
        else spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scratch"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate results under this application's scratch directory."""
    return f"{scratch_root(spark)}/tallyhouse-{spark.sparkContext.applicationId}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch and read it back, so it survives executor loss and the optimizer knows its size."""
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob pattern, using the Hadoop filesystem for that path."""
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        glob_path
    )
    return [status.getPath().toString() for status in statuses or []]


def list_committed_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed output directories matching a glob pattern, sorted by name.

    Spark writes ``_SUCCESS`` only after all output files are in place. A job that writes each load to its own
    directory therefore commits its data and progress atomically, and interrupted loads are not listed.
    Streaming sink directories are included, because their metadata log exposes only complete batches.
    """
    markers = glob_paths(spark, pattern + "/{_SUCCESS,_spark_metadata}")
    return sorted(marker.rpartition("/")[0] for marker in markers)


def overwrite_partitions(
    df: DataFrame,
    table: str,
    columns: Sequence[str],
    partitions: Iterable[tuple],
    **options: str,
) -> None:
    """Overwrite ``partitions``, given as tuples of ``columns`` values, with ``df`` and leave the others unchanged.

    Dynamic partition overwrite only replaces partitions that receive rows, so those with none are cleared explicitly.
    """
    reader = df.sparkSession.read.schema(df.schema)
    df.limit(0).write.mode("ignore").partitionBy(*columns).parquet(table)
    old_files = set(reader.parquet(table).inputFiles())
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*columns).parquet(table)
    unchanged_files = old_files.intersection(reader.parquet(table).inputFiles())
    unchanged_dirs = {
        "/".join(path.split("/")[-1 - len(columns) : -1]) for path in unchanged_files
    }
    for partition_dir in unchanged_dirs & {
        "/".join(map("{}={}".format, columns, values)) for values in partitions
    }:
        df.drop(*columns).limit(0).write.mode("overwrite").parquet(
            f"{table}/{partition_dir}"
        )


def next_model_version(spark: SparkSession, model_dir: str) -> str:
    """Return the next version name in ``model_dir``. Old versions are retained so their scores can be reproduced."""
    versions = [
        path.split("/")[-2]
        for path in list_committed_paths(spark, f"{model_dir}/v*/metadata")
    ]
    next_version = int(versions[-1].removeprefix("v")) + 1 if versions else 1
    return f"v{next_version:05d}"
