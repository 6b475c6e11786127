"""Shared helpers for the corpus jobs: document keys and selective lookups of documents by key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    split,
    struct,
    transform,
    xxhash64,
)

DOCUMENT_KEY = ["doc", "version"]
NULL_ID_SENTINEL = 2**63 - 1
MAX_BROADCAST_KEYS = 1_000_000
BLOOM_WORDS = 2_000_000

# Scripts written without spaces, where each character is treated as a word: Thai and Lao, Myanmar, Khmer, kana,
# and the Han ideographs.
UNSPACED_SCRIPTS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> list[Column]:
    """Return the non-null key columns ``doc`` and ``version``, which identify and order documents.

    Rows with the same id and text share a key, and null ids sort last. Different texts with the same id are
    distinguished by their hashes, so null ids do not become a hot key even if a third of the rows have one.
    """
    return [
        coalesce(doc_id, lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(text).alias("version"),
    ]


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows that may match a row of ``keys``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most ``BLOOM_WORDS`` 64-bit words. With 20 million keys the false
    positive rate is about 10%. A saturated filter passes every row; there are never false negatives.
    """
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("long")
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    ]
    first_bit, second_bit = [
        call_function("shiftleft", one, position) for position in bit_positions
    ]
    word_index = pmod(key_hash, lit(BLOOM_WORDS))
    bit_mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("set_bits")
    )
    might_contain = (col("word") == word_index) & (
        col("set_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def fetch_texts(docs: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Return the key and ``text`` of each document in ``requested_keys``, deduplicated by key.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to filter the scan. Larger key sets use a shuffle join, with
    ``apply_bloom_filter`` applied first to reduce the number of texts shuffled.
    """
    keys = requested_keys.select(*DOCUMENT_KEY).distinct()
    texts = docs.select(*document_key(), "text")
    if keys.count() <= MAX_BROADCAST_KEYS:
        return texts.join(broadcast(keys), DOCUMENT_KEY, "left_semi").dropDuplicates(
            DOCUMENT_KEY
        )
    return (
        apply_bloom_filter(texts, keys)
        .dropDuplicates(DOCUMENT_KEY)
        .join(keys, DOCUMENT_KEY, "left_semi")
    )


def union_with_originals(
    docs: DataFrame, originals: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return both tables' texts flagged with ``is_original``, and a mapping from version keys to their ``document``.

    A document's versions are its own text and, if lines were removed from it, the original with the same id. The two
    must still share a line, so an unrelated original that happens to have the same id is not matched.
    """
    texts = docs.select("doc_id", "text", lit(False).alias("is_original"))
    versions = texts.select(*document_key()).withColumn(
        "document", struct(*DOCUMENT_KEY)
    )
    if originals is None:
        return texts, versions.distinct()

    lines = split("text", "\n")
    max_line_hash = xxhash64(array_max(lines)).alias("line")
    current_docs = texts.select(
        struct(*document_key()).alias("document"), "doc_id", max_line_hash
    )
    hashed_doc = struct(
        *document_key(),
        "doc_id",
        transform(lines, lambda line: xxhash64(line)).alias("lines"),
    )
    original_lines = originals.select(inline(array(hashed_doc))).select(
        *DOCUMENT_KEY, "doc_id", explode("lines").alias("line")
    )
    matched_originals = original_lines.join(
        current_docs.distinct().hint("rebalance"), ["doc_id", "line"]
    ).select(versions.columns)
    return (
        texts.union(originals.select("doc_id", "text", lit(True))),
        versions.union(matched_originals).distinct(),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark does not eliminate common subexpressions inside array functions, and re-evaluates them for every element.
    """
    return transform(array(value), lambda x: func(x))[0]
