"""Fault injection helpers that simulate a failure just before a write commits and silent data loss in storage."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_before_commit(folder: str):
    """Fail the first Parquet write under ``folder``, leaving no ``_SUCCESS`` marker, and assert that the job raises."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, **options) -> None:
        if f"/{folder}/" not in f"{path}/":
            return original_write(writer, path, **options)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False),
            path,
            **options,
        )
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test|resume from step"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


@contextmanager
def losing_a_row(folder: str):
    """Drop one row from the largest part file after each successful Parquet write under ``folder``."""
    original_write = DataFrameWriter.parquet

    def write_and_drop_row(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        if f"/{folder}/" in f"{path}/":
            largest_file = max(
                Path(path).glob("part-*"),
                key=lambda part_file: pq.read_metadata(part_file).num_rows,
            )
            pq.write_table(pq.ParquetFile(largest_file).read().slice(1), largest_file)
            largest_file.with_name(f".{largest_file.name}.crc").unlink()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_drop_row)
        yield
