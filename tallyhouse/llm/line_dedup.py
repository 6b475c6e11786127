"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within edit distance k if deleting some positions from each makes them equal and leaves at most k
distinct gaps: a gap at the same position in both is a substitution, any other an insertion (Bocek, Hunt and
Stiller, 2007). Each line emits the hashes of its variants with up to k deletions, a join on the variant hash produces
candidate pairs, and their edit distance is verified. The same rule applies to lines of any length.

Variants outnumber the characters in the corpus, so three lossless pruning steps run first. Exact duplicates are
reduced to their first occurrence. Since k edits leave one of k + 1 segments intact, a line that shares no segment with
another has no near duplicate. Finally, near duplicates match before their first edit and after their last, which rules
out variants whose deletions are inconsistent with the longest prefix and suffix the line shares with other lines.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, pairwise, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_except,
    array_join,
    array_union,
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    evaluate_once,
    fetch_texts,
)
from tallyhouse.storage import new_scratch_path

# Units that an edit can insert, delete or replace, each represented by its delimiter.
CHARACTER_UNIT = ""
WORD_UNIT = " "

NON_WHITESPACE_PATTERN = r"\S"
OTHER_WHITESPACE = "\t\r\f\v"
ANCHOR_STEP = 4
LINES_PER_BATCH = 256
VARIANT_SCHEMA = "rank long, variant long, gaps array<long>"
LINE_COUNT_COLUMNS = ["n_lines", "n_exact_removed", "n_near_removed"]


def _trim_line(line: str) -> Column:
    return btrim(line, lit(" " + OTHER_WHITESPACE))


def _normalise_whitespace(line: Column) -> Column:
    """Collapse whitespace in a trimmed line to single spaces. Most lines are already normalised and skip the regex."""
    needs_normalising = reduce(or_, map(line.contains, ["  ", *OTHER_WHITESPACE]))
    return when(needs_normalising, regexp_replace(line, r"\s+", " ")).otherwise(line)


def _count_units(normalised_line: Column, unit: str) -> Column:
    if unit == CHARACTER_UNIT:
        return F.length(normalised_line)
    return (
        octet_length(normalised_line)
        - octet_length(replace(normalised_line, lit(WORD_UNIT)))
        + 1
    )


def _compute_anchor_hashes(
    normalised_line: Column, n_units: Column, unit: str, max_edits: int
) -> Column:
    """Hash line segments into blocking keys (anchors), such that any two lines within ``max_edits`` share one.

    The segments are the prefix, the suffix, and the inner segments at every offset that edits could cause. Their width
    is rounded down to a multiple of ``ANCHOR_STEP``, so a line just above a boundary also emits the anchors for the
    shorter lines it could match.
    """

    def take_prefix(line: Column, count: Column) -> Column:
        return (
            call_function("substring_index", line, lit(unit), count)
            if unit
            else left(line, count)
        )

    def take_suffix(line: Column, count: Column) -> Column:
        return take_prefix(line, -count) if unit else right(line, count)

    def hash_segments(width: Column) -> Column:
        inner_offsets = product(
            range(2, max_edits + 1), range(1 - max_edits, max_edits)
        )
        prefixes = [
            take_prefix(normalised_line, width * segment_no + shift)
            for segment_no, shift in inner_offsets
        ]
        return array(
            xxhash64(take_prefix(normalised_line, width)),
            *(
                xxhash64(take_suffix(prefix, width))
                for prefix in (*prefixes, normalised_line)
            ),
        )

    lengths = (n_units, n_units - max_edits)
    anchor_width, min_width = [
        (length / (ANCHOR_STEP * (max_edits + 1))).cast("int") * ANCHOR_STEP
        for length in lengths
    ]
    return when(anchor_width == min_width, hash_segments(anchor_width)).otherwise(
        concat(hash_segments(anchor_width), hash_segments(min_width))
    )


def _split_units(line: str, unit: str) -> Sequence[str]:
    return line.split(unit) if unit else line


def common_prefix_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    return bisect_left(
        range(1, min(len(first), len(second)) + 1),
        True,
        key=lambda end: first[:end] != second[:end],
    )


def is_within_edit_distance(first: Sequence, second: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if first == second or not max_edits:
        return first == second
    prefix_len = common_prefix_length(first, second)
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_within_edit_distance(
            first[prefix_len + i :], second[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def compute_shared_prefix_lengths(sorted_lines: list[str], unit: str) -> list[int]:
    """Return an upper bound on the prefix length, in units, that each line shares with any other line.

    ``sorted_lines`` is a contiguous batch of a sorted table, so the longest common prefix is with an adjacent line.
    The first and last lines may have a neighbour outside the batch, so their full length is used.
    """
    adjacent_lengths = [
        len(sorted_lines[0]),
        *(common_prefix_length(*pair) for pair in pairwise(sorted_lines)),
        len(sorted_lines[-1]),
    ]
    max_lengths = map(max, pairwise(adjacent_lengths))
    return [
        line.count(unit, 0, end) + 1 if unit else end
        for line, end in zip(sorted_lines, max_lengths)
    ]


def generate_deletion_variants(
    units: Sequence[str], max_edits: int, prefix_len: int, suffix_len: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the hash and gaps of each deletion variant that can match, given the shared prefix and suffix lengths.

    A sequence's hash is the sum of its units, each mixed with its position. A deletion shifts later units left by one,
    so with a prefix sum for each deletion count, the cost of hashing a variant is independent of line length.
    A gap is encoded by its position in the variant and the number of earlier deletions at that position.
    """
    n_units = len(units)
    if isinstance(units, str):
        codes = (
            np.frombuffer(units.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
            << 32
        )
    else:
        codes = np.array(
            [xxh3_64_intdigest(word.encode()) for word in units], np.uint64
        )
    terms = codes + (np.arange(n_units) - np.arange(max_edits + 1)[:, None]).astype(
        np.uint64
    )
    for multiplier in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xD6E8FEB86659FD93):
        terms = (terms ^ terms >> 32) * np.uint64(multiplier)
    prefix_sums = np.zeros((max_edits + 1, n_units + 1), np.uint64)
    terms.cumsum(axis=1, out=prefix_sums[:, 1:])

    # With max_edits deletions no other edits remain, so they must start in the shared prefix and end in the shared suffix.
    deletions = [
        positions
        for count in range(max_edits)
        for positions in combinations(range(n_units), count)
    ]
    for leading in combinations(range(n_units), max_edits - 1):
        if not leading:
            deletions += [
                (position,)
                for position in range(
                    max(n_units - 1 - suffix_len, 0), min(prefix_len + 1, n_units)
                )
            ]
        elif leading[0] <= prefix_len:
            deletions += [
                (*leading, last)
                for last in range(
                    max(n_units - 1 - suffix_len, leading[-1] + 1), n_units
                )
            ]
    for deleted in deletions:
        segments = enumerate(pairwise([-1, *deleted, n_units]))
        variant_hash = sum(
            prefix_sums.item(shift, end) - prefix_sums.item(shift, previous + 1)
            for shift, (previous, end) in segments
        )
        gaps = [position - i for i, position in enumerate(deleted)]
        yield variant_hash % 2**64 - 2**63, [
            gap * max_edits + gaps[:i].count(gap) for i, gap in enumerate(gaps)
        ]


def _build_variants(candidate_lines: DataFrame, unit: str, max_edits: int) -> DataFrame:
    """Build each ranked line's ``variant`` hashes and ``gaps``, sorting twice to find shared prefixes and suffixes."""

    def add_prefix_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "head",
                pa.array(
                    compute_shared_prefix_lengths(batch["line"].to_pylist(), unit)
                ),
            )

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"rank": pa.int64(), "variant": pa.int64(), "gaps": pa.list_(pa.int64())}
        )
        for batch in filter(len, batches):
            ranks, lines, prefix_lengths = batch.to_pydict().values()
            rows = list(
                zip(
                    ranks,
                    lines,
                    prefix_lengths,
                    compute_shared_prefix_lengths([line[::-1] for line in lines], unit),
                )
            )
            for start in range(0, len(rows), LINES_PER_BATCH):
                variants = [
                    (rank, *variant)
                    for rank, line, prefix_len, suffix_len in rows[
                        start : start + LINES_PER_BATCH
                    ]
                    for variant in generate_deletion_variants(
                        _split_units(line, unit), max_edits, prefix_len, suffix_len
                    )
                ]
                yield pa.record_batch(list(zip(*variants)), schema=schema)

    with_prefix_lengths = (
        candidate_lines.select("rank", "line")
        .orderBy("line")
        .mapInArrow(add_prefix_lengths, "rank long, line string, head long")
    )
    return with_prefix_lengths.orderBy(reverse("line")).mapInArrow(
        emit_variants, VARIANT_SCHEMA
    )


def _find_near_duplicate_lines(
    docs: DataFrame, first_occurrences: DataFrame, unit: str, max_edits: int
) -> DataFrame:
    """Return the position (``place``) of each distinct line that is within ``max_edits`` of an earlier line."""
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark)

    line_anchors = first_occurrences.select("place", explode("anchors").alias("anchor"))
    shared_anchors = line_anchors.groupBy("anchor").count().where(col("count") > 1)
    (
        line_anchors.join(shared_anchors.hint("rebalance"), "anchor", "left_semi")
        .groupBy("place.doc", "place.version")
        .agg(collect_set("place.line_no").alias("line_nos"))
        .write.parquet(f"{scratch_path}/wanted")
    )
    candidate_positions = spark.read.parquet(f"{scratch_path}/wanted")

    def select_candidate_lines(lines: Column) -> Column:
        return transform(
            "line_nos",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    # Variants are numerous, so they carry a compact, order-preserving surrogate key instead of the full position.
    (
        fetch_texts(docs, candidate_positions)
        .join(candidate_positions, DOCUMENT_KEY)
        .select(
            *DOCUMENT_KEY,
            inline(evaluate_once(split("text", "\n"), select_candidate_lines)),
        )
        .select(
            struct(*DOCUMENT_KEY, "line_no").alias("place"),
            _normalise_whitespace(_trim_line("line")).alias("line"),
        )
        .orderBy("place")
        .withColumn("rank", monotonically_increasing_id())
        .write.parquet(f"{scratch_path}/suspects")
    )
    candidate_lines = spark.read.parquet(f"{scratch_path}/suspects")

    _build_variants(candidate_lines, unit, max_edits).write.parquet(
        f"{scratch_path}/variants"
    )
    variants = spark.read.schema(VARIANT_SCHEMA).parquet(f"{scratch_path}/variants")

    # Lines with the same variant and gaps are all near duplicates of each other, so each only needs comparing with
    # the earliest. This keeps the pair count linear however many lines share a template.
    earliest_per_variant = (
        variants.groupBy("variant", col("gaps").alias("other_gaps"))
        .agg(F.min("rank").alias("other"), F.count("*").alias("lines"))
        .where((col("lines") > 1) | (size("other_gaps") < max_edits))
    )
    candidate_pairs = (
        variants.join(earliest_per_variant.hint("rebalance"), "variant")
        .where(
            (size(array_union("gaps", "other_gaps")) <= max_edits)
            & (col("rank") != col("other"))
        )
        .select(
            greatest("rank", "other").alias("rank"),
            least("rank", "other").alias("earlier"),
        )
        .distinct()
    )

    @arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        tokenised_pairs = (
            [_split_units(line.as_py(), unit) for line in pair]
            for pair in zip(lines, earlier_lines)
        )
        return pa.array(
            [is_within_edit_distance(*pair, max_edits) for pair in tokenised_pairs],
            pa.bool_(),
        )

    return (
        candidate_pairs.join(candidate_lines, "rank")
        .join(
            candidate_lines.select("rank", "line").toDF("earlier", "earlier_line"),
            "earlier",
        )
        .where(is_near_duplicate("line", "earlier_line"))
        .select("place")
        .distinct()
    )


def deduplicate_lines(
    docs: DataFrame, unit: str = CHARACTER_UNIT, max_edits: int = 1
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add counts of its original and removed lines.

    A line is removed if it equals an earlier one, by ``doc_id`` and line number, ignoring surrounding whitespace.
    It is also removed if an earlier line, retained or not, is within ``max_edits`` after collapsing each run of
    whitespace to one space. Edits are counted in ``CHARACTER_UNIT``, which suits every script, or in ``WORD_UNIT``,
    under which all single-word lines are near duplicates. A line of n units has up to n to the power of
    ``max_edits`` variants, so very long lines are cheap only when ``max_edits`` is 1.

    Blank lines are always retained and not counted. A null text stays null, and a text with all its lines removed
    becomes blank. Duplicate rows count as one document and get the same result; null ids sort last. Other columns pass
    through, but ``n_lines``, ``n_exact_removed`` and ``n_near_removed`` are overwritten. Empty input returns no rows.
    """
    if max_edits < 1 or unit not in (CHARACTER_UNIT, WORD_UNIT):
        raise ValueError(
            "max_edits must be at least 1, and the unit CHARACTERS or WORDS"
        )
    spark = docs.sparkSession

    # Lines are keyed by a 128-bit hash. Partial aggregation deduplicates them within each task before the shuffle.
    # The generators force the evaluation order: the key once per text, and the anchors before the rows are sorted.
    first_occurrences_path = new_scratch_path(spark)
    trimmed = _trim_line("line")
    occurrence = struct(
        xxhash64(trimmed).alias("high"),
        xxhash64(lit(1), trimmed).alias("low"),
        struct(*DOCUMENT_KEY, "line_no").alias("place"),
        _compute_anchor_hashes(col("spaced"), col("n_units"), unit, max_edits).alias(
            "anchors"
        ),
    )
    (
        docs.select(inline(array(struct(*document_key(), "text"))))
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(col("line").rlike(NON_WHITESPACE_PATTERN))
        .withColumn("spaced", _normalise_whitespace(trimmed))
        .withColumn("n_units", _count_units(col("spaced"), unit))
        .select(inline(array(occurrence)))
        .groupBy("high", "low")
        .agg(F.min("place").alias("place"), any_value("anchors").alias("anchors"))
        .select("place", "anchors")
        .write.parquet(first_occurrences_path)
    )
    first_occurrences = spark.read.parquet(first_occurrences_path)

    is_near_duplicate = col("is_near")
    flagged_lines = first_occurrences.select(
        "place.*", lit(False).alias("is_near")
    ).union(
        _find_near_duplicate_lines(docs, first_occurrences, unit, max_edits).select(
            "place.*", lit(True)
        )
    )
    line_nos_by_doc = flagged_lines.groupBy(*DOCUMENT_KEY).agg(
        collect_list(when(~is_near_duplicate, col("line_no"))).alias("first"),
        collect_list(when(is_near_duplicate, col("line_no"))).alias("near"),
    )

    distinct_line_nos = coalesce("decided.first", array())
    near_dup_line_nos = coalesce("decided.near", array())

    def rebuild_text(lines: Column) -> Column:
        blank_line_nos = array_compact(
            transform(
                lines,
                lambda line, line_no: when(
                    ~line.rlike(NON_WHITESPACE_PATTERN), line_no
                ),
            )
        )
        retained_line_nos = sort_array(
            concat(blank_line_nos, array_except(distinct_line_nos, near_dup_line_nos))
        )
        n_lines = (size(lines) - size(blank_line_nos)).cast("long")
        return struct(
            array_join(
                transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            ).alias("text"),
            coalesce(n_lines, lit(0)).alias("n_lines"),
            coalesce(n_lines - size(distinct_line_nos), lit(0)).alias(
                "n_exact_removed"
            ),
            size(near_dup_line_nos).cast("long").alias("n_near_removed"),
        )

    doc, version = document_key("input.doc_id", "input.text")
    join_condition = (doc == col("decided.doc")) & (version == col("decided.version"))
    rebuilt = evaluate_once(split("input.text", "\n"), rebuild_text)
    row = col("row")
    for name in ("text", *LINE_COUNT_COLUMNS):
        row = row.withField(name, col("rebuilt")[name])
    return (
        docs.alias("input")
        .join(
            line_nos_by_doc.hint("rebalance").alias("decided"), join_condition, "left"
        )
        .select(
            struct("input.*").alias("row"), explode(array(rebuilt)).alias("rebuilt")
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents and return their texts with duplicate lines removed, along with the line counts."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return deduplicate_lines(docs.select("doc_id", "text"))
