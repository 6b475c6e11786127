"""Detect credentials in text using known patterns and entropy thresholds.

The scan is a single column expression of Spark built-in functions, with no shuffle and no Python on the executors.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.documents import evaluate_once


class SecretPattern(NamedTuple):
    """A known secret format. The full match is reported if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """An entropy rule that flags a run of ``alphabet`` characters if any window reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Credential assignments, cloud access key IDs and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_PATTERN, 2, 12),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)

# Each threshold is about two standard deviations below the mean entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: placeholders, UUIDs, keyboard sequences, and identifiers or paths made of words.
ALLOW_LIST = (
    r"(?i)example|placeholder|changeme|redacted|xxxxxx",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-][0-9]*+)++$",
    r"^[A-Z_]+$",
)

ENTROPY_SCALE = 1 << 20


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``value`` and ``end`` offset in code points.

    End offsets are the prefix sums of the gap and match lengths. They are computed with a stride-doubling scan,
    which takes O(n log n) steps for n matches.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        exponents = sequence(lit(0), log2(size(values)).cast("int"))
        end_offsets = aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            lengths,
            lambda totals, stride: transform(
                totals,
                lambda total, index: total
                + coalesce(get(totals, index - stride), lit(0)),
            ),
        )
        matches = zip_with(
            values,
            end_offsets,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy of any ``window`` consecutive characters in a string over ``alphabet``.

    A window's entropy is log2(window) - sum(c * log2(c)) / window over its character counts c. Each step decrements
    one count and increments one, so only two terms change. The sum uses fixed-point integers to avoid rounding drift.
    Returns null for strings shorter than the window.
    """
    terms = [
        round(count * math.log2(count) * ENTROPY_SCALE) if count else 0
        for count in range(window + 1)
    ]
    term_deltas = array(
        *[lit(after - before).cast("long") for before, after in zip(terms, terms[1:])]
    )

    def compute_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            counts = state["counts"]
            incoming = get(symbols, position)
            outgoing = coalesce(get(symbols, position - window), lit(-1))
            increment = get(term_deltas, get(counts, incoming))
            decrement = coalesce(get(term_deltas, get(counts, outgoing) - 1), lit(0))
            total = state["total"] + when(incoming == outgoing, 0).otherwise(
                increment - decrement
            )
            return struct(
                transform(
                    counts,
                    lambda n, symbol: n
                    + (symbol == incoming).cast("int")
                    - (symbol == outgoing).cast("int"),
                ).alias("counts"),
                total.alias("total"),
                when(position >= window - 1, least(state["least"], total)).alias(
                    "least"
                ),
            )

        initial_state = struct(
            array_repeat(lit(0), len(alphabet)).alias("counts"),
            lit(0).cast("long").alias("total"),
            lit(None).cast("long").alias("least"),
        )
        return aggregate(
            transform(symbols, lambda _, position: position),
            initial_state,
            slide_window,
        )["least"]

    symbols = transform(
        split(candidate, ""), lambda character: F.position(character, lit(alphabet)) - 1
    )
    return math.log2(window) - evaluate_once(symbols, compute_min_sum) / (
        window * ENTROPY_SCALE
    )


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding in the full ``text``.

    Offsets are zero-based code point positions with an exclusive end. Findings are sorted by start, then by detector
    order, and different kinds may overlap. The allow-list applies only to entropy findings, never to known patterns.
    It suppresses only the matching slash-delimited part of a candidate, so a key later in a path is still detected.

    Null or empty text has no findings, and runtime is roughly linear in text length. Duplicate rows are preserved,
    empty input produces empty output, and an existing ``secrets`` column is overwritten.
    """
    text = coalesce("text", lit(""))
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_pattern_matches(rule: SecretPattern) -> Column:
        return F.filter(
            _find_matches(text, rule.pattern),
            lambda match: length(
                regexp_extract(match["value"], rule.pattern, rule.group)
            )
            >= rule.min_length,
        )

    def find_entropy_matches(char_class: CharacterClass) -> Column:
        _, alphabet, window, min_bits = char_class
        char_regex = (
            "[" + "".join(rf"\x{{{ord(character):x}}}" for character in alphabet) + "]"
        )

        def is_likely_secret(segment: Column) -> Column:
            is_candidate = (length(segment) >= window) & ~segment.rlike(allow_regex)
            return is_candidate & (
                max_window_entropy(segment, alphabet, window) >= min_bits
            )

        return F.filter(
            _find_matches(text, f"(?<!{char_regex}){char_regex}{{{window},}}"),
            lambda match: exists(
                split(match["value"], f"(?<![^/])[^/]*?(?:{allow_regex})[^/]*"),
                is_likely_secret,
            ),
        )

    def to_spans(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda match: struct(
                (match["end"] - length(match["value"])).alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
            ),
        )

    kinds = lit([detector.kind for detector in (*patterns, *classes)])
    detector_matches = [
        *map(find_pattern_matches, patterns),
        *map(find_entropy_matches, classes),
    ]
    sorted_spans = sort_array(
        concat(
            *[to_spans(matches, rank) for rank, matches in enumerate(detector_matches)]
        )
    )
    secrets = transform(
        sorted_spans,
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's finding counts, a digest of its known-pattern spans, and all spans as a string."""
    docs = spark.read.parquet(f"{source}/documents.parquet")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return scan_secrets(docs).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*pattern_kinds)))
        .cast("long")
        .alias("n_entropy"),
    )
