"""Tests for secret scanning. All credentials in this module are fake."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    document_secrets,
    max_window_entropy,
    scan_secrets,
)
from tests.comparing import get_physical_plan, collect_sorted_rows

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def highest_entropy(text: str, window_size: int) -> float | None:
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    return max(
        (
            -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
            for counts in window_counts
        ),
        default=None,
    )


def find_high_entropy_spans(text: str) -> list[tuple[str, int, int]]:
    def is_allowed(part: str) -> bool:
        return any(
            re.search(pattern.replace(r"\p{XDigit}", "[0-9a-fA-F]"), part)
            for pattern in ALLOW_LIST
        )

    def has_allowed_word(part: str) -> bool:
        return is_allowed(f" {part} ")

    spans = []
    for kind, alphabet, window_size, min_bits in CHARACTER_CLASSES:
        for match in re.finditer(f"[{re.escape(alphabet)}]{{{window_size},}}", text):
            if has_allowed_word(match[0]) or not is_allowed(match[0]):
                segment_groups = groupby(match[0].split("/"), has_allowed_word)
                parts = [
                    "/".join(segments)
                    for is_suppressed, segments in segment_groups
                    if not is_suppressed
                ]
                if any(
                    not is_allowed(part)
                    and (highest_entropy(part, window_size) or 0) >= min_bits
                    for part in parts
                ):
                    spans.append((kind, *match.span()))
    return spans


def test_pattern_findings_and_offsets_match_python_reference(docs_of, rng):
    fragments = [
        "token",
        "API_key",
        "Secret",
        "ſecret",
        ":",
        "=",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "Z7Q2MX4", "09af3c1e"]
    texts = [
        "".join(rng.choices(fragments, [2] * 12 + [3, 9, 9], k=150)) for _ in range(150)
    ]
    texts += [
        None,
        "",
        "token: secret: abcdefghijklmnop",
        "a" * 16,
        "0123456789abcdef😀" * 5_000,
    ]
    actual = collect_sorted_rows(
        scan_secrets(docs_of(texts), classes=()), "doc_id", "secrets"
    )
    expected = [find_pattern_spans(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(SECRET_PATTERNS)
    assert [list(map(tuple, spans)) for _, spans in actual] == expected


def test_sliding_window_entropy_matches_brute_force(docs_of, rng):
    texts = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 60)))
        for _ in range(200)
    ]
    actual = collect_sorted_rows(
        docs_of(texts).select("doc_id", max_window_entropy(col("text"), "abcdefgh", 12))
    )
    assert [bits for _, bits in actual] == pytest.approx(
        [highest_entropy(text, 12) for text in texts], abs=1e-5
    )


def test_detects_random_keys_of_every_character_class(docs_of, rng):
    keys = [
        (
            kind,
            "".join(
                rng.choices(alphabet[:16] if kind == "entropy_hex" else alphabet, k=40)
            ),
        )
        for kind, alphabet, _, _ in CHARACTER_CLASSES
        for _ in range(100)
    ]
    actual = collect_sorted_rows(
        scan_secrets(docs_of([f"é uses {key}." for _, key in keys])),
        "doc_id",
        "secrets",
    )
    detection_counts = Counter(
        kind for (kind, _), (_, spans) in zip(keys, actual) if (kind, 7, 47) in spans
    )
    assert len(detection_counts) == 3 and min(detection_counts.values()) >= 97


def test_allow_list_suppresses_entropy_findings_but_not_pattern_findings(docs_of):
    texts = [
        "q7Zp2Lx9EXAMPLEw4Rt8Vb1Nc6Md3",
        string.ascii_letters,
        "QuickBrownFoxJumpsOverLazyDog",
        "token=q7Zp2Lx9EXAMPLEw4Rt8Vb1Nc6Md3",
    ]
    with_allow_list = collect_sorted_rows(
        scan_secrets(docs_of(texts)).select("doc_id", "secrets.kind")
    )
    assert [kinds for _, kinds in with_allow_list] == [[], [], [], ["assign"]]
    without_allow_list = collect_sorted_rows(
        scan_secrets(docs_of(texts), allow_list=()).select("doc_id", "secrets.kind")
    )
    assert all("entropy_base64" in kinds for _, kinds in without_allow_list)


def test_allowed_word_does_not_suppress_key_in_another_path_segment(docs_of):
    key = "q7Zp2Lx9Kw4Rt8Vb1Nc6Md3Hj5Gy"
    texts = [
        f"https://h.io/prod/{key}",
        f"https://h.io/example/{key}",
        f"https://h.io/{key}/example",
    ]
    assert (
        collect_sorted_rows(scan_secrets(docs_of(texts)), "secrets.kind")
        == [(["entropy_base64"],)] * 3
    )


def test_detects_key_inside_long_low_entropy_string(docs_of):
    text = "z" * 20_000 + "q7Zp2Lx9Kw4Rt8Vb1Nc6Md3Hj5Gy" + "z" * 20_000
    assert collect_sorted_rows(
        scan_secrets(docs_of([text, "Word" * 20_000])), "doc_id", "secrets"
    ) == [
        (0, [("entropy_base64", 0, len(text))]),
        (1, []),
    ]


def test_scan_handles_duplicates_column_collisions_and_empty_input(docs_of):
    docs_df = docs_of([(None, "f" * 16)] * 2).withColumns(
        {"secrets": lit(1), "value": lit(2), "end": lit(3)}
    )
    assert (
        collect_sorted_rows(scan_secrets(docs_df), "secrets", "value", "end")
        == [([("hex", 0, 16)], 2, 3)] * 2
    )
    assert scan_secrets(docs_of([])).collect() == []


def test_corpus_scan_matches_reference_without_python_udfs_or_shuffle(spark, sample):
    result_df = document_secrets(spark, sample)
    texts = (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        spans = find_pattern_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == kind for s in spans) for kind in SECRET_PATTERNS
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        all_spans = sorted(
            spans + find_high_entropy_spans(text), key=lambda span: span[1]
        )
        assert row.spans == ",".join(":".join(map(str, span)) for span in all_spans)
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
