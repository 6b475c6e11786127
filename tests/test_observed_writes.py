from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, nullif

from tallyhouse.operators.clustering import range_partition_and_sort
from tallyhouse.plans.questions import read_warehouse_table
from tallyhouse.quality.checks import Rule
from tallyhouse.quality.observed import (
    ControlCheckError,
    dq_load_checks,
    observe_write,
    compute_metrics,
    write_and_verify,
)
from tests.comparing import collect_sorted_rows
from tests.faults import losing_a_row


@pytest.fixture(scope="module")
def spark(settings):
    """Yield a session that retries each failed task once to simulate cluster task retries."""
    with SparkSession.Builder().config(
        map={**settings, "spark.master": "local[4,2]"}
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


def test_observed_metrics_need_no_extra_job_and_match_recomputed_metrics(
    spark, warehouse
):
    amount = col("amount")
    df = spark.range(1000, numPartitions=4).select(
        nullif(col("id") % 100 - 10, lit(5)).alias("amount")
    )
    rules = [Rule("positive", "numbers", amount, amount > 0)]
    spark.sparkContext.setJobGroup("observed", "the write")
    metrics = observe_write(
        df, lambda observed_df: observed_df.write.parquet(warehouse), ["amount"], rules
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("observed")) == 1
    assert metrics == {"row_count": 1000, "amount": 39_450, "positive": 110}
    assert metrics == compute_metrics(spark.read.parquet(warehouse), ["amount"], rules)


def test_range_partition_sampling_and_task_retries_do_not_double_count_rows(
    spark, warehouse, many_slices
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    def write(observed_df):
        observed_df.mapInArrow(fail_first_attempt, "id long").write.parquet(warehouse)

    assert observe_write(
        range_partition_and_sort(spark.range(100), ["id"]), write, ["id"]
    ) == {"row_count": 100, "id": 4950}


def test_write_and_verify_detects_row_loss(spark, warehouse):
    assert write_and_verify(spark.range(0), f"{warehouse}/none", ["id"]) == {
        "row_count": 0,
        "id": 0,
    }
    with losing_a_row("numbers"), pytest.raises(
        ControlCheckError, match="id is 5.00, not 6.00; row_count is 2.00"
    ):
        write_and_verify(
            spark.range(1, 4, numPartitions=1), f"{warehouse}/numbers", ["id"]
        )


def test_failed_check_blocks_publishing_only_for_affected_table(
    spark, source_of, warehouse
):
    valid_entry = {"debit_amount": 5}
    two_sided_entry = {"debit_amount": 5, "credit_amount": 5}
    source_at_threshold = source_of(
        gl_entries=[valid_entry] * 3 + [two_sided_entry], bank_transactions=[{}]
    )
    assert (
        dq_load_checks(spark, source_at_threshold, warehouse, Decimal(25))
        .where(~col("passed"))
        .isEmpty()
    )

    source_over_threshold = source_of(
        gl_entries=[valid_entry] * 2 + [two_sided_entry], bank_transactions=[{}, {}]
    )
    failed_df = dq_load_checks(
        spark, source_over_threshold, warehouse, Decimal(25)
    ).where(~col("passed"))
    assert collect_sorted_rows(failed_df) == [
        ("ledger_lines", "debit_or_credit", 1, False)
    ]
    assert read_warehouse_table(spark, warehouse, "checked_ledger_lines").count() == 4
    assert read_warehouse_table(spark, warehouse, "checked_transactions").count() == 2
