import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
    join_hamming_neighbours,
)
from tests.comparing import collect_sorted_rows


def split_words(text: str) -> list[str]:
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", text.lower())


def make_shingles(text: str, width: int = 5) -> list[tuple]:
    words = split_words(text)
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_window_overlap(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], float]:
    widths = [min(len(split_words(item)), 5) for item in items]
    item_shingles = {
        item_id: Counter(make_shingles(item, widths[item_id]))
        for item_id, item in enumerate(items)
    }
    item_freq = Counter(
        shingle for counts in item_shingles.values() for shingle in counts
    )

    def sum_idf(counts: Counter) -> int:
        return sum(
            n * round(1000 * math.log1p(len(item_shingles) / (item_freq[s] or 1)))
            for s, n in counts.items()
        )

    max_similarities = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in item_shingles.items():
            shingles = make_shingles(text, widths[item_id])
            windows = (
                Counter(shingles[start : start + item.total()])
                for start in range(len(shingles))
            )
            similarities = [
                sum_idf(window & item) / sum_idf(window | item)
                for window in windows
                if window & item
            ]
            if max(similarities, default=0) >= 0.8:
                max_similarities[doc_id, item_id] = max(similarities)
    return max_similarities


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_leaks_match_brute_force(
    docs_of, rng, made_up_words, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    template = made_up_words(12)
    items = [made_up_words(size) for size in (4, 5, 14, 40, 70, 70)] + [
        made_up_words(6) * 5
    ]
    items += [template + made_up_words(10) for _ in range(3)]

    def generate_contaminated_text() -> str:
        words = list(rng.choice(items))[rng.choice([0, 0, 1, 3]) :]
        for _ in range(rng.choice([0, 0, 1, 2])):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = made_up_words(
                rng.randint(0, 1)
            )
        excerpt = rng.choice([" ", ", ", "\n"]).join(words)
        return " ".join(
            [
                *made_up_words(rng.choice([0, 9])),
                excerpt.upper(),
                *made_up_words(rng.choice([0, 9])),
            ]
        )

    texts = [generate_contaminated_text() for _ in range(120)] + [
        generate_contaminated_text() + " " + generate_contaminated_text()
        for _ in range(20)
    ]
    texts += [
        " ".join(template + made_up_words(10)),
        " ".join(reversed(items[4])),
        *texts[:20],
    ]
    short_items = [
        "eureka",
        "Why not?",
        "one plus one",
        "what is two plus",
        "二加二等于几？",
        "你好",
    ]
    texts += [
        *short_items,
        *(f"请问{item}谢谢" for item in short_items),
        "what is two",
        "why, oh why, is it not",
        "二加三等于几",
    ]
    items = [*(" ".join(words) for words in items), *short_items]
    expected = brute_force_window_overlap(texts, items)
    assert sum(similarity < 1 for similarity in expected.values()) > 20
    assert {item_id for _, item_id in expected} == set(range(len(items)))

    leaks = find_leaks(docs_of(texts), docs_of(items).toDF("item_id", "text"))
    actual = {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity in collect_sorted_rows(
            leaks, "doc", "item_id", "similarity"
        )
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (17, 6)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, rng, radius, blocks
):
    def to_int64(bits: int) -> int:
        return bits - (bits >> 63 << 64)

    item_hashes = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(-3, 1)))
        for _ in range(600)
    ]
    window_hashes = list({rng.choice(item_hashes) ^ mask for mask in flip_masks})
    result = join_hamming_neighbours(
        spark.createDataFrame(
            [(1, to_int64(bits)) for bits in window_hashes], "size int, simhash long"
        ),
        spark.createDataFrame(
            [(1, to_int64(bits)) for bits in item_hashes], "size int, item_simhash long"
        ),
        len(item_hashes),
        radius,
        blocks,
    )
    expected = [
        (to_int64(a), to_int64(b))
        for a in window_hashes
        for b in item_hashes
        if (a ^ b).bit_count() <= radius
    ]
    assert collect_sorted_rows(result, "simhash", "item_simhash") == sorted(expected)


def test_handles_nulls_duplicates_column_name_collisions_and_leak_at_end_of_long_text(
    docs_of, made_up_words
):
    item = " ".join(made_up_words(20))
    rows = [
        (None, item),
        (None, "clean"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "filler words " * 100_000 + item),
    ]
    docs = docs_of(rows).withColumns(
        {name: lit(1) for name in ("doc", "row", "size", "item_id")}
    )
    benchmark = docs_of([(None, item), (None, item), (1, None), (2, "")]).toDF(
        "item_id", "text"
    )
    result = drop_contaminated(docs, benchmark.withColumn("doc_id", lit(1)))
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (2, ""),
    ]


def test_breaks_ties_by_first_window_and_lowest_item_id(spark, docs_of, tmp_path):
    item = "one two three four five six"
    docs_of([f"first {item} and again {item}"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs_of([(7, item), (3, item.upper())]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted_rows(benchmark_contamination(spark, str(tmp_path))) == [
        (0, True, 2, 3, 1.0, 1)
    ]


def test_handles_empty_benchmark_or_corpus(docs_of):
    docs = docs_of(["one two three four five six"])
    empty_docs = docs_of([])
    assert drop_contaminated(docs, empty_docs.toDF("item_id", "text")).count() == 1
    assert drop_contaminated(empty_docs, docs.toDF("item_id", "text")).count() == 0


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, sample):
    items = [
        set(make_shingles(text))
        for text in pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    ]
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    shingle_sets = (set(make_shingles(text)) for text in docs["text"])
    expected_flags = [
        any(len(item & shingles) >= 0.8 * len(item) for item in items)
        for shingles in shingle_sets
    ]
    assert any(expected_flags)
    flags = collect_sorted_rows(
        benchmark_contamination(spark, sample), "doc_id", "contaminated"
    )
    assert flags == list(zip(docs["doc_id"], expected_flags))
