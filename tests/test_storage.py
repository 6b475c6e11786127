from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.operators import changes
from tallyhouse.plans.nightly import unused_folders
from tallyhouse.storage import (
    list_committed_paths,
    next_model_version,
    overwrite_partitions,
    new_scratch_path,
)
from tests.comparing import collect_sorted_rows
from tests.faults import stopped_before_commit


def test_lists_only_committed_writes(spark, warehouse):
    assert list_committed_paths(spark, f"{warehouse}/notes/load=*") == []
    for load_id in (2, 1):
        spark.range(1).write.parquet(f"{warehouse}/notes/load={load_id}")
    with stopped_before_commit("notes"):
        spark.range(1).write.parquet(f"{warehouse}/notes/load=3")
    with pytest.raises((PySparkException, Py4JJavaError)):
        fail_on_last_task = (
            when(col("id") == 7, raise_error("x")).otherwise("fine").alias("value")
        )
        spark.range(8, numPartitions=8).select(fail_on_last_task).write.parquet(
            f"{warehouse}/notes/load=4"
        )
    committed_paths = list_committed_paths(spark, f"{warehouse}/notes/load=*")
    assert [path.rpartition("/")[2] for path in committed_paths] == ["load=1", "load=2"]


def test_only_obsolete_snapshots_are_listed_as_unused(spark, warehouse):
    is_table = col("table_name") != "scratch"
    assert unused_folders(spark, warehouse).where(is_table).isEmpty()
    for batch_no in range(3):
        spark.range(1).write.parquet(f"{warehouse}/balances/snapshot={batch_no}")
        spark.range(1).write.parquet(f"{warehouse}/applied/batch_no={batch_no}")
    with stopped_before_commit("balances"):
        spark.range(1).write.parquet(f"{warehouse}/balances/snapshot=3")
    (unused_row,) = unused_folders(spark, warehouse).where(is_table).collect()
    assert unused_row.table_name == "balances" and unused_row.folder.endswith(
        "snapshot=0"
    )


def test_model_version_is_not_reused_after_older_versions_expire(spark, warehouse):
    assert next_model_version(spark, f"{warehouse}/models/triage") == "v00001"
    spark.range(1).write.json(f"{warehouse}/models/triage/v00007/metadata")
    assert next_model_version(spark, f"{warehouse}/models/triage") == "v00008"


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_path_uses_checkpoint_dir_or_falls_back_to_warehouse(master):
    context = SimpleNamespace(master=master, applicationId="app-1")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///tables"}
    )
    assert new_scratch_path(session).startswith(
        "hdfs:///tables/scratch/tallyhouse-app-1/"
    )
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(session).startswith("hdfs:///shared/tallyhouse-app-1/")


def test_scratch_dirs_of_other_applications_are_listed_as_unused(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.plans.nightly.scratch_root", lambda _: str(tmp_path)
    )
    for name in (
        "tallyhouse-ended",
        f"tallyhouse-{spark.sparkContext.applicationId}",
        "unrelated",
    ):
        (tmp_path / name).mkdir()
    assert [
        row.folder.split("/")[-1] for row in unused_folders(spark, warehouse).collect()
    ] == ["tallyhouse-ended"]


def test_overwrite_clears_target_partitions_with_no_new_rows(spark, warehouse):
    initial_df = spark.range(3).withColumn("part", col("id"))
    overwrite_partitions(initial_df, warehouse, ["part"], [(0,), (1,), (2,)])
    replacement_df = initial_df.where(col("part") == 1).withColumn("id", -col("id"))
    overwrite_partitions(replacement_df, warehouse, ["part"], [(1,), (2,), (7,)])
    assert collect_sorted_rows(spark.read.parquet(warehouse), "part", "id") == [
        (0, 0),
        (1, -1),
    ]


def test_change_set_compaction_preserves_deletes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(changes, "CHANGES_PER_SNAPSHOT", 2)
    table_path = f"{warehouse}/state"
    change_sets = [
        [(1, "a", False), (2, "b", False)],
        [(1, None, True)],
        [(3, "c", False)],
        [(2, "B", False)],
        [],
    ]
    for batch_no, rows in [
        *enumerate(change_sets[:4]),
        (3, change_sets[3]),
        (4, change_sets[4]),
    ]:
        changes_df = spark.createDataFrame(rows, "id int, v string, is_deleted boolean")
        changes.write_change_set(changes_df, table_path, ["id"], batch_no)

    def read_state(before_batch: int | None) -> list[tuple]:
        return collect_sorted_rows(
            changes.current_rows(
                spark.read.parquet(
                    *changes.list_active_folders(spark, table_path, before_batch)
                ),
                ["id"],
            )
        )

    assert [read_state(1), read_state(3), read_state(None)] == [
        [(1, "a"), (2, "b")],
        [(2, "b"), (3, "c")],
        [(2, "B"), (3, "c")],
    ]
    active_folders = [
        path.split("/")[-1] for path in changes.list_active_folders(spark, table_path)
    ]
    assert active_folders == ["snapshot=00000003", "change=00000004"]
    unused_rows = collect_sorted_rows(
        unused_folders(spark, warehouse).where(col("table_name") == "state"), "folder"
    )
    assert [path.split("/")[-1] for (path,) in unused_rows] == [
        "change=00000000",
        "change=00000001",
    ]
