from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.line_dedup import (
    CHARACTER_UNIT,
    WORD_UNIT,
    generate_deletion_variants,
    deduplicate_lines,
    is_within_edit_distance,
)
from tests.comparing import edit_distance, collect_sorted_rows


def brute_force_line_dedup(texts: list[str], unit: str, max_edits: int) -> list[tuple]:
    seen_lines, results = {}, []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        n_lines = 0
        n_exact_removed = 0
        n_near_removed = 0
        for line in text.split("\n"):
            units = line.split() if unit == WORD_UNIT else " ".join(line.split())
            n_lines += bool(units)
            candidates = (
                other
                for other in seen_lines.values()
                if other and abs(len(units) - len(other)) <= max_edits
            )
            if units and line.strip() in seen_lines:
                n_exact_removed += 1
            elif units and any(
                edit_distance(units, other) <= max_edits for other in candidates
            ):
                n_near_removed += 1
            else:
                retained_lines.append(line)
            seen_lines[line.strip()] = units
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                n_lines,
                n_exact_removed,
                n_near_removed,
            )
        )
    return results


@pytest.mark.parametrize(
    ("unit", "max_edits"),
    [(CHARACTER_UNIT, 1), (CHARACTER_UNIT, 2), (WORD_UNIT, 1), (WORD_UNIT, 3)],
)
def test_line_dedup_matches_brute_force(docs_of, rng, unit, max_edits):
    vocabulary = ["a", "b", "c", "dé", "😀"]
    originals = [
        rng.choices(vocabulary, k=length) for length in (*range(20), 5, 6, 11, 12, 18)
    ]

    def generate_edited_line() -> str:
        words = list(rng.choice(originals))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        return (
            rng.choice(["", "", "\t"])
            + rng.choice([" ", " ", "  "]).join(words)
            + rng.choice(["", "", "\r"])
        )

    texts = [
        "\n".join(generate_edited_line() for _ in range(rng.randint(1, 12)))
        for _ in range(60)
    ]
    expected = brute_force_line_dedup(texts, unit, max_edits)
    assert sum(row[3] for row in expected) > 30 and sum(row[4] for row in expected) > 30
    shuffled = rng.sample(list(enumerate(texts)), len(texts))
    assert (
        collect_sorted_rows(deduplicate_lines(docs_of(shuffled), unit, max_edits))
        == expected
    )


def test_deduplicates_short_lines_and_scripts_without_spaces(docs_of):
    first = [
        "Contents",
        "Page 1",
        "all rights reserved by acme",
        "版权所有，不得转载",
        "Index",
    ]
    second = [
        "Content",
        "Page 2",
        "all rights  reserved by acme",
        "版权所有。不得转载",
        "Summary",
        "今天天气很好",
    ]
    result = deduplicate_lines(docs_of(["\n".join(first), "\n".join(second)]))
    assert collect_sorted_rows(result, "n_near_removed", "text") == [
        (0, "\n".join(first)),
        (4, "Summary\n今天天气很好"),
    ]


@pytest.mark.parametrize(
    "units", ["to be or not to be", ("to", "be", "or", "not", "to", "be")]
)
def test_deletion_variant_hash_matches_equivalent_line_hash(units):
    def hash_line(line_units: tuple) -> int:
        return next(
            generate_deletion_variants(
                "".join(line_units) if isinstance(units, str) else line_units, 1, 0, 0
            )
        )[0]

    variants = {
        variant
        for n_deleted in range(3)
        for variant in combinations(units, len(units) - n_deleted)
    }
    hashes = {
        variant_hash
        for variant_hash, _ in generate_deletion_variants(
            units, 2, len(units), len(units)
        )
    }
    assert hashes == set(map(hash_line, variants)) and len(hashes) == len(variants)
    assert hash_line(units[::-1]) not in hashes


def test_is_within_edit_distance_matches_reference_implementation(rng):
    for _ in range(2000):
        left, right, max_edits = *(
            rng.choices("ab", k=rng.randint(0, 6)) for _ in range(2)
        ), rng.randint(1, 3)
        assert is_within_edit_distance(left, right, max_edits) == (
            edit_distance(left, right) <= max_edits
        )


@pytest.mark.parametrize("unit", [CHARACTER_UNIT, WORD_UNIT])
def test_scales_to_many_templated_lines_and_very_long_lines(
    docs_of, made_up_words, unit
):
    """An all-pairs comparison of the templated lines would produce 200 million rows."""
    long_line = (
        made_up_words(60_000) if unit == WORD_UNIT else " ".join(made_up_words(10_000))
    )
    texts = [
        f"page {chr(0x4E00 + index)} of the very same long list"
        for index in range(20_000)
    ]
    result = deduplicate_lines(
        docs_of(
            [
                *texts,
                unit.join(long_line),
                unit.join(long_line[:59_000] + long_line[59_001:]),
            ]
        ),
        unit,
    )
    assert collect_sorted_rows(result.where(col("text") != ""), "doc_id") == [
        (0,),
        (20_000,),
    ]


def test_handles_nulls_duplicates_and_column_name_collisions(docs_of):
    rows = [
        (None, "aa\nzz"),
        (1, None),
        (2, ""),
        (3, "aa\n\naa\nbb"),
        (3, "aa\n\naa\nbb"),
        (4, "bb"),
    ]
    docs = docs_of(rows).withColumns(
        {name: lit(7) for name in ("doc", "row", "first", "line", "n_lines")}
    )
    result = deduplicate_lines(docs)
    assert result.columns == [*docs.columns, "n_exact_removed", "n_near_removed"]
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_exact_removed", "doc", "row", "first"
    ) == [
        (None, "zz", 2, 1, 7, 7, 7),
        (1, None, 0, 0, 7, 7, 7),
        (2, "", 0, 0, 7, 7, 7),
        *[(3, "aa\n\nbb", 3, 1, 7, 7, 7)] * 2,
        (4, "", 1, 1, 7, 7, 7),
    ]


def test_empty_input_returns_no_rows(docs_of):
    assert deduplicate_lines(docs_of([])).collect() == []
