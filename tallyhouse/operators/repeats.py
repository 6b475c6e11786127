"""Deduplication for large feeds that avoids shuffling rows known to be unique."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.storage import materialize

# Maximum number of 64-bit words in the Bloom filter of duplicate IDs, which bounds its broadcast size.
FILTER_WORDS = 1 << 20


def distinct_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Return the same rows as ``df.distinct()``, shuffling and comparing only potential duplicates.

    Duplicate rows share an ID, so IDs that occur more than once are added to a single-hash Bloom filter. Rows that
    do not match the filter are unique. False positives increase the shuffle size but never change the result.
    The input is scanned more than once, so it should be read directly from files.
    """
    id_hash = xxhash64(id_column)
    word_index = pmod(shiftright(id_hash, 6), FILTER_WORDS)
    bit_index = pmod(id_hash, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    duplicate_ids = (
        df.groupBy(id_column).agg(count("*").alias("_copies")).where(col("_copies") > 1)
    )
    bloom_filter = materialize(
        duplicate_ids.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )
    if bloom_filter.isEmpty():
        return df

    with_filter_bits = df.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    unique_rows, candidates = (
        with_filter_bits.where(condition).select(df.columns)
        for condition in (~is_candidate, is_candidate)
    )
    return unique_rows.union(candidates.distinct())
