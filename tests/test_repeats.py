"""Test that deduplication using an ID filter returns the same rows as ``distinct``."""

from collections import Counter

import pytest

from tallyhouse.operators import repeats

EDGE_CASE_ROWS = [
    (1, "a"),
    (1, "a"),
    (1, "other"),
    (None, "b"),
    (None, "b"),
    (None, None),
    (2, None),
    (2, None),
    (-3, "c"),
]
UNIQUE_ROWS = [(row_id, "single") for row_id in range(10, 500)]


@pytest.mark.parametrize("filter_words", [1, repeats.FILTER_WORDS])
@pytest.mark.parametrize(
    "rows",
    [[], UNIQUE_ROWS, EDGE_CASE_ROWS + UNIQUE_ROWS],
    ids=["empty", "no_repeats", "repeats"],
)
def test_removes_duplicates_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words, rows
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", filter_words)
    deduplicated_df = repeats.distinct_rows(
        spark.createDataFrame(rows, "id bigint, text string"), "id"
    )
    assert deduplicated_df.columns == ["id", "text"] and Counter(
        map(tuple, deduplicated_df.collect())
    ) == Counter(set(rows))
