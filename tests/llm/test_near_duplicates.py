from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import documents, near_duplicates
from tallyhouse.llm.near_duplicates import (
    LshForestConfig,
    compute_common_prefix_lengths,
    drop_near_duplicates,
    cluster_near_duplicates,
    near_duplicate_classes,
    get_prefix_lengths,
    compute_minhash_signature,
    tile_partition_id,
)
from tests.comparing import collect_sorted_rows


def brute_force_near_duplicates(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    """Compare all pairs and return (ID, lowest ID in its cluster, link count) for each document."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingle_sets[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    link_counts, cluster_ids = dict.fromkeys(texts, 0), {
        doc_id: doc_id for doc_id in texts
    }
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)) > 0:
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                link_counts[left_id], link_counts[right_id] = (
                    link_counts[left_id] + 1,
                    link_counts[right_id] + 1,
                )
                min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
                cluster_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in cluster_ids.items()
                }
    return sorted(
        (doc_id, cluster_ids[doc_id], link_counts[doc_id]) for doc_id in texts
    )


@pytest.mark.parametrize(("tile_texts", "broadcast_keys"), [(256, 1000), (7, 0)])
def test_clusters_and_link_counts_match_brute_force(
    docs_of, rng, made_up_words, monkeypatch, tile_texts, broadcast_keys
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", broadcast_keys)
    original, chain, passage, long_doc = (
        made_up_words(count) for count in (150, 400, 60, 30_000)
    )
    large_cluster = [
        [word if rng.random() > 0.012 else "other" for word in original]
        for _ in range(150)
    ]
    sliding_windows = [chain[start : start + 100] for start in range(0, 300, 6)]
    shared_passage_docs = [
        passage + made_up_words(rng.randint(1, 25)) for _ in range(40)
    ]
    boundary_cases = [
        long_doc[:54],
        long_doc[:44],
        long_doc[:43],
        long_doc,
        long_doc[5:],
    ]
    texts = [
        " ".join(words)
        for words in large_cluster
        + sliding_windows
        + shared_passage_docs
        + boundary_cases
    ]
    texts += ["Short one", "short\tONE", "short two", "", " "]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = docs_of(list(texts.items()))
    expected = brute_force_near_duplicates(texts)
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(docs, tile_texts=tile_texts),
            "doc_id",
            "class_id",
            "n_links",
        )
        == expected
    )
    clusters_without_counts = cluster_near_duplicates(
        docs, tile_texts=tile_texts, count_links=False
    )
    assert collect_sorted_rows(clusters_without_counts, "doc_id", "class_id") == [
        row[:2] for row in expected
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_large_cluster_has_near_linear_cost_and_no_partition_skew(
    docs_of, made_up_words, monkeypatch, count_links
):
    original = made_up_words(200)
    core_docs = [[*original, f"copy{index}"] for index in range(800)]
    # Each outlier is too dissimilar to match the core documents and joins the cluster only via its bridge document.
    bridges = [original + made_up_words(30) for _ in range(4)]
    outliers = [bridge + made_up_words(30) for bridge in bridges]
    texts = dict(
        enumerate(
            " ".join(words)
            for words in [*core_docs, *bridges, *outliers, original + made_up_words(70)]
        )
    )
    captured_tiles = []
    original_in_tiles = near_duplicates._in_tiles

    def capture_tiles(stored, tiles, *args):
        captured_tiles.append(tiles)
        return original_in_tiles(stored, tiles, *args)

    monkeypatch.setattr(near_duplicates, "_in_tiles", capture_tiles)
    clusters = cluster_near_duplicates(
        docs_of(list(texts.items())), tile_texts=16, count_links=count_links
    )
    assert collect_sorted_rows(clusters, "doc_id", "class_id") == [
        *((doc_id, 0) for doc_id in range(808)),
        (808, 808),
    ]
    assert not count_links or collect_sorted_rows(
        clusters.groupBy("n_links").count()
    ) == [(0, 1), (1, 4), (801, 4), (803, 800)]
    assert sum(tiles.count() for tiles in captured_tiles) < 5 * len(texts)

    partition_id = tile_partition_id(
        captured_tiles[0].select("tile").distinct().count()
    )
    assert max(
        collect_sorted_rows(captured_tiles[0].groupBy(partition_id).count(), "count")
    ) < (len(texts) / 10,)


@pytest.mark.parametrize(
    ("added_words", "lengths"), [(1, [8]), (20, [8, 7]), (24, [8, 7, 6])]
)
def test_prefix_descent_stops_when_estimated_recall_reaches_target(
    docs_of, made_up_words, added_words, lengths
):
    originals = [made_up_words(100) for _ in range(100)]
    steps = []
    texts = [
        " ".join(words)
        for original in originals
        for words in (original, original + made_up_words(added_words))
    ]
    clusters = cluster_near_duplicates(docs_of(texts), on_step=steps.append)
    assert collect_sorted_rows(clusters, "n_links") == [(1,)] * 200
    assert [step.prefix_length for step in steps] == lengths and sum(
        step.candidates for step in steps
    ) == 100
    assert [step.recall >= 0.9999 for step in steps] == [
        length == lengths[-1] for length in lengths
    ]


def test_does_not_link_rows_across_scopes(docs_of, made_up_words):
    text = " ".join(made_up_words(100))
    docs = docs_of([text, text, f"{text} more", f"{text} other"]).withColumn(
        "lang", col("doc_id") % 2
    )
    clusters = cluster_near_duplicates(
        docs, LshForestConfig(target_recall=0.99), within="lang"
    )
    assert collect_sorted_rows(clusters, "doc_id", "class_id", "n_links") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 0, 1),
        (3, 1, 1),
    ]


def test_scripts_without_spaces_are_compared_by_character(docs_of, rng):
    text, unrelated_text = (
        "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(560))
        for _ in range(2)
    )
    clusters = cluster_near_duplicates(
        docs_of([text, text[:300] + text[301:], unrelated_text]),
        LshForestConfig(target_recall=0.99),
    )
    assert collect_sorted_rows(clusters, "doc_id", "class_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_sample_corpus_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = brute_force_near_duplicates(dict(zip(docs["doc_id"], docs["text"])))
    assert collect_sorted_rows(near_duplicate_classes(spark, sample)) == expected


def test_prefix_lengths_decrease_until_target_recall_is_reached():
    assert get_prefix_lengths(LshForestConfig(target_recall=0.99)) == [8]
    assert get_prefix_lengths(LshForestConfig()) == [8, 7, 6]
    assert get_prefix_lengths(LshForestConfig(threshold=0.5))[-1] == 1
    with pytest.raises(ValueError, match="cannot reach"):
        get_prefix_lengths(LshForestConfig(trees=2))


def test_measured_recall_at_threshold_matches_theoretical_recall():
    rng = np.random.default_rng(5)
    config = LshForestConfig(trees=8, target_recall=0.9)
    permutations = (
        rng.integers(1 << 32, size=(config.trees, config.depth), dtype=np.uint32) | 1
    )
    match_count = 0
    for shingles in rng.integers(1 << 64, size=(2000, 100), dtype=np.uint64):
        signatures = np.stack(
            [
                compute_minhash_signature(shingles[:90], permutations),
                compute_minhash_signature(shingles[10:], permutations),
            ]
        )
        match_count += (
            compute_common_prefix_lengths(signatures, get_prefix_lengths(config))[0, 1]
            > 0
        )
    assert match_count / 2000 == pytest.approx(1 - (1 - 0.8**6) ** 8, abs=0.02)


def test_keeps_one_row_per_cluster_and_preserves_columns(docs_of):
    rows = [
        (None, "a b"),
        (4, "A B"),
        (4, "A B"),
        (9, "a b"),
        (None, "c"),
        (None, "d"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs = docs_of(rows).withColumns(
        {name: lit(1) for name in ("doc", "row", "class_id", "sketch")}
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, "c"),
        (None, "d"),
        (4, "A B"),
        (5, None),
        (6, None),
        (7, ""),
    ]


def test_empty_input_returns_no_rows(docs_of):
    assert cluster_near_duplicates(docs_of([])).collect() == []
