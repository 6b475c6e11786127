import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from tallyhouse.llm import collocations
from tallyhouse.llm.collocations import (
    count_stripes,
    find_collocations,
    rank_collocations,
    top_collocations,
)
from tests.comparing import collect_sorted_rows

TEXTS_SCHEMA = "lang string, text string"


def brute_force_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            ngrams = (
                tuple(words[i : i + n])
                for n in range(1, 5)
                for i in range(len(words) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)

    results = []
    for lang, freq in counts_by_lang.items():
        candidates = {
            phrase: count
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrases = (
            (ngram[i : i + n], freq[ngram])
            for ngram in candidates
            for n in range(2, len(ngram))
            for i in (0, 1, 2)
        )
        subsumed = {
            phrase
            for phrase, parent_count in subphrases
            if 100 * parent_count >= 80 * freq[phrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            splits = [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (2_000_000 * freq[phrase] // (split[1] + split[2]), *split)
                for split in splits
            )
            scored.append(
                (-score, -freq[phrase], " ".join(phrase).encode(), left, right)
            )
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left,
                    right,
                    total_words,
                    -score,
                )
            )
    return sorted(results)


@pytest.mark.parametrize(("filter_slots", "top"), [(1 << 20, 10_000), (1, 25)])
def test_collocations_match_brute_force_regardless_of_filter_saturation(
    spark, rng, monkeypatch, filter_slots, top
):
    monkeypatch.setattr(collocations, "MAX_FILTER_SLOTS", filter_slots)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    words = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "～",
        "😀",
        "x\xa0y",
        "\0",
        "new york",
        "as far as it goes",
    ]
    separators = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r", "\x0b", "?!"]

    def generate_text() -> str:
        sampled_words = (
            rng.choice([*words, f"rare{rng.randrange(500)}"])
            for _ in range(rng.randint(0, 60))
        )
        return "".join(rng.choice(separators) + word for word in sampled_words).lstrip(
            " "
        )

    rows = [
        (rng.choice(["en", "en", "de", "", "und", None]), generate_text())
        for _ in range(500)
    ]
    rows += [
        ("en", None),
        ("fr", ""),
        ("es", "..."),
        *rows[:20],
        ("long", "la " * 200_000),
    ]
    docs = (
        spark.createDataFrame(rows, TEXTS_SCHEMA)
        .coalesce(3)
        .withColumns({"phrase": lit(1), "count": lit(1)})
    )
    expected = brute_force_collocations(rows, 4, top)
    assert {row[2].count(" ") for row in expected} == {1, 2, 3}
    assert (
        collect_sorted_rows(
            rank_collocations(find_collocations(docs, min_count=4), top)
        )
        == expected
    )


def test_drops_prefix_and_suffix_phrases_subsumed_at_exactly_80_percent(spark):
    texts = (
        ["x a b"] * 8
        + ["a b"] * 2
        + ["c d y"] * 8
        + ["c d"] * 2
        + ["e f z"] * 8
        + ["e f"] * 3
    )
    result = find_collocations(
        spark.createDataFrame([("en", text) for text in texts], TEXTS_SCHEMA),
        min_count=8,
    )
    assert collect_sorted_rows(result, "phrase", "a", "l", "r", "n", "score") == [
        ("c d y", 8, 10, 8, 86, 888_888),
        ("e f", 11, 11, 11, 86, 1_000_000),
        ("e f z", 8, 11, 8, 86, 842_105),
        ("x a b", 8, 8, 10, 86, 888_888),
    ]


def test_scores_are_exact_when_product_exceeds_64_bits(spark, monkeypatch):
    phrase_count = 10**15
    left_count = 10**15
    right_count = 3 * 10**15 + 1
    rows = [
        ("en", "", left_count + right_count, {"a": left_count, "b": right_count}, 0),
        ("en", "a", left_count, {"b": phrase_count}, 1),
        ("en", "b", right_count, {}, 1),
    ]
    stripes = spark.createDataFrame(rows, collocations.MERGED_STRIPE_SCHEMA)
    monkeypatch.setattr(collocations, "count_stripes", lambda *_: stripes)
    assert collect_sorted_rows(find_collocations(stripes), "phrase", "score") == [
        ("a b", 499_999)
    ]


def test_hot_prefix_stripe_is_split_into_segments(spark):
    text = concat(lit("the w"), (col("id") % 2000).cast("string"))
    docs = spark.range(4000, numPartitions=3).select(
        lit("en").alias("lang"), text.alias("text")
    )
    segments = (
        count_stripes(docs, min_count=2, max_words=2)
        .where(col("prefix") == "the")
        .collect()
    )
    assert sum(segment.total for segment in segments) == 4000
    assert sum(len(segment.extensions) for segment in segments) == 2000
    assert max(len(segment.extensions) for segment in segments) < 200


def test_empty_input_returns_no_rows(spark):
    assert (
        rank_collocations(
            find_collocations(spark.createDataFrame([], TEXTS_SCHEMA)), 10
        ).collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = brute_force_collocations(list(zip(docs["lang"], docs["text"])), 30, 2000)
    assert expected and collect_sorted_rows(top_collocations(spark, sample)) == expected
