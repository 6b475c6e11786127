"""Test that ``orphan_counts`` matches child and parent keys in a single aggregation."""

import pytest

from tallyhouse.quality.checks import orphan_counts
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("once_per_key", "expected"), [(False, (7, 5, 3)), (True, (4, 3, 3))]
)
def test_counts_orphans_with_one_shuffle_and_no_join(spark, once_per_key, expected):
    child_df = spark.createDataFrame(
        [(1,), (1,), (2,), (2,), (3,), (None,), (None,)], "child bigint"
    )
    parent_df = spark.createDataFrame([(1,), (1,), (4,), (None,)], "parent bigint")
    counts_df = orphan_counts(child_df, parent_df, once_per_key)
    assert (
        "Join" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("Exchange hashpartitioning") == 1
    )
    assert collect_sorted_rows(counts_df) == [expected]
    assert collect_sorted_rows(
        orphan_counts(child_df.limit(0), parent_df, once_per_key)
    ) == [(0, 0, 0)]
