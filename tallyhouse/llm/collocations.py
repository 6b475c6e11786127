"""Extract collocations (phrases whose words co-occur far more often than they occur apart) for each corpus language.

Counting uses the stripes pattern (Lin and Dyer, 2010). A stripe maps each word that follows a prefix to its count.
Each task builds stripes for its own texts, and stripes with the same prefix are merged by an element-wise sum. The
end of a clause also counts as a next word, so a merged stripe's total is the prefix frequency, its entries are the
one-word extensions, and its maximum is the count of the most frequent extension.

Each pass extends the prefixes by one word and builds stripes only for frequent prefixes, which tasks look up in a
size-bounded Bloom filter. False positives are counted exactly and filtered out after the merge. To mitigate skew,
the stripe of a hot prefix is split into segments by next-word hash, so no single task has to merge all of it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    desc,
    explode,
    lit,
    map_from_entries,
    map_values,
    nullif,
    pmod,
    sequence,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.blocks import (
    dictionary_encode_spans,
    split_text_blocks,
    flatten_text_bytes,
)
from tallyhouse.operators.ordered import add_running_aggregates
from tallyhouse.storage import new_scratch_path

UNKNOWN_LANGUAGE = "und"

# Phrases never cross a clause boundary. Spaces and tabs only separate words within a clause.
CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

# Sentinel next word, used at the end of a clause and as the bucket for all infrequent next words.
EMPTY_WORD = ""

BLOCK_BYTES = 8 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PHRASES_PER_SLOT = 4
MAX_FILTER_SLOTS = 1 << 22

# A stripe is split once its count exceeds 1 / SEGMENTS_PER_TASK of one task's merge workload.
SEGMENTS_PER_TASK = 4

STRIPE_KEY = ["lang", "prefix", "segment"]
STRIPE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "prefix": pa.string(),
        "segment": pa.int32(),
        "next_words": pa.map_(pa.string(), pa.int32()),
    }
)
MERGED_STRIPE_SCHEMA = "lang string, prefix string, total long, extensions map<string, long>, prefix_words int"


class PrefixFilter(NamedTuple):
    """Bloom filter of the frequent prefixes of one length, plus the segment count of each hot prefix."""

    words: int
    slots: np.ndarray
    hot_hashes: np.ndarray
    hot_segments: np.ndarray


def _hash_texts(texts: pa.Array) -> np.ndarray:
    text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, text_bytes), np.uint64, len(text_bytes))


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each phrase hash by one word. The empty phrase is seeded with the hash of its language name."""
    return (phrase_hashes ^ phrase_hashes >> 29) * HASH_MULTIPLIER + word_hashes


def _compute_bloom_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits that each hash sets in its 64-bit Bloom filter slot."""
    one = np.uint64(1)
    return (
        one << (hashes >> 58) | one << (hashes >> 52 & 63) | one << (hashes >> 46 & 63)
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize the texts and return each word's vocabulary id, each word's clause id, and the vocabulary."""
    data, text_offsets = flatten_text_bytes(texts)
    data = np.frombuffer(
        np.insert(data, text_offsets, CLAUSE_DELIMITERS[0]).tobytes().lower(), np.uint8
    )
    all_bytes = np.arange(256)
    in_word = ~np.isin(all_bytes, list(CLAUSE_DELIMITERS + WORD_DELIMITERS))[data]
    starts, ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
    word_ids, vocabulary = dictionary_encode_spans(
        data[in_word], np.append(0, (ends - starts).cumsum())
    )
    clause_ends = np.flatnonzero(np.isin(all_bytes, list(CLAUSE_DELIMITERS))[data])
    return word_ids, np.searchsorted(clause_ends, ends), vocabulary


def build_block_stripes(
    lang: str, texts: pa.Array, prefixes: PrefixFilter
) -> pa.RecordBatch:
    """Build stripes from a block of texts in one language, for the prefixes that pass the filter."""
    word_ids, clause_ids, vocabulary = split_words(texts)
    n_words = len(word_ids)
    length = prefixes.words
    empty_word_id = len(vocabulary)
    vocabulary = pa.concat_arrays([vocabulary, pa.array([EMPTY_WORD])])
    word_hashes = _hash_texts(vocabulary)
    word_ids = np.append(word_ids, np.full(length + 1, empty_word_id, word_ids.dtype))
    clause_ids = np.append(clause_ids, np.full(length + 1, -1))

    hashes = np.full(n_words, xxh3_64_intdigest(lang.encode()), np.uint64)
    for offset in range(length):
        hashes = _extend_phrase_hashes(hashes, word_hashes[word_ids[offset:][:n_words]])
    bits = _compute_bloom_bits(hashes)
    within_clause = clause_ids[max(length - 1, 0) :][:n_words] == clause_ids[:n_words]
    is_prefix = np.append(
        within_clause & (prefixes.slots[hashes % len(prefixes.slots)] & bits == bits),
        True,
    )
    starts = np.flatnonzero(is_prefix[:-1])

    # Apriori pruning: a phrase can be frequent only if the suffix after its first word is also frequent.
    next_words = np.where(
        is_prefix[starts + 1] & (clause_ids[starts + length] == clause_ids[starts]),
        word_ids[starts + length],
        empty_word_id,
    )
    hot_indices = (
        pc.index_in(hashes[starts], pa.array(prefixes.hot_hashes))
        .fill_null(-1)
        .to_numpy()
    )
    segments = (
        word_hashes[next_words]
        % np.append(prefixes.hot_segments, 1).astype(np.uint64)[hot_indices]
    )
    key = {
        "segment": segments.astype(np.int32),
        **{f"word_{offset}": word_ids[starts + offset] for offset in range(length)},
    }
    by_next_word = pa.table({**key, "next": next_words}).group_by(
        [*key, "next"], use_threads=False
    )
    by_stripe = by_next_word.aggregate([([], "count_all")]).group_by(
        list(key), use_threads=False
    )
    stripes = by_stripe.aggregate([("next", "list"), ("count_all", "list")])

    segment, *words, next_ids, counts = (
        stripes[name].combine_chunks() for name in (*key, "next_list", "count_all_list")
    )
    prefix = (
        pc.binary_join_element_wise(*map(vocabulary.take, words), " ")
        if words
        else pa.repeat("", len(stripes))
    )
    counters = pa.MapArray.from_arrays(
        next_ids.offsets,
        vocabulary.take(next_ids.values),
        counts.values.cast(pa.int32()),
    )
    return pa.record_batch(
        [pa.repeat(lang, len(stripes)), prefix, segment, counters], schema=STRIPE_SCHEMA
    )


def _build_local_stripes(texts: DataFrame, prefixes: PrefixFilter) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(tuple(prefixes))

    def build_partition_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for block in split_text_blocks(
                    batch.filter(pc.equal(batch["lang"], lang)), BLOCK_BYTES
                ):
                    yield build_block_stripes(
                        lang.as_py(),
                        block["text"],
                        PrefixFilter(*broadcast_filter.value),
                    )

    return texts.mapInArrow(build_partition_stripes, from_arrow_schema(STRIPE_SCHEMA))


def merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Sum each key's stripes element-wise into a ``total`` and the ``extensions`` seen at least ``min_count`` times.

    All aggregations reuse a single shuffle on the stripe key.
    """
    word, count = col("word"), col("count")
    return (
        stripes.repartition(*STRIPE_KEY)
        .select(*STRIPE_KEY, explode("next_words").alias("word", "count"))
        .groupBy(*STRIPE_KEY, word)
        .agg(F.sum(count).alias("count"))
        .groupBy(
            *STRIPE_KEY,
            when((count >= min_count) & (word != EMPTY_WORD), word).alias("word"),
        )
        .agg(F.sum(count).alias("count"))
        .groupBy(*STRIPE_KEY)
        .agg(
            F.sum(count).alias("total"),
            map_from_entries(
                collect_list(when(word.isNotNull(), struct(word, count)))
            ).alias("extensions"),
        )
        .drop("segment")
    )


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode merged stripes into one row per ``phrase``, with its length ``n_words`` and its count ``a``."""
    return stripes.select("*", explode("extensions").alias("word", "a")).select(
        "lang",
        concat_ws(" ", nullif("prefix", lit("")), "word").alias("phrase"),
        (col("prefix_words") + 1).alias("n_words"),
        "a",
    )


def _build_prefix_filter(
    phrases: DataFrame, length: int, tasks: int
) -> PrefixFilter | None:
    """Build the next pass's filter from the frequent phrases of one length, or return None if there are none.

    The filter has at most ``MAX_FILTER_SLOTS`` slots and at most ``SEGMENTS_PER_TASK`` hot phrases per task.
    """
    n_phrases, occurrences = phrases.agg(F.count("*"), F.sum("a")).first()
    if not n_phrases:
        return None
    slots = np.zeros(
        min(n_phrases // PHRASES_PER_SLOT + 1, MAX_FILTER_SLOTS), np.uint64
    )
    n_slots = len(slots)

    @arrow_udf("hash long, slot long, bits long")
    def hash_phrases(langs: pa.Array, words: pa.Array) -> pa.Array:
        hashes = _hash_texts(langs)
        for word_hashes in _hash_texts(words.flatten()).reshape(-1, length).T:
            hashes = _extend_phrase_hashes(hashes, word_hashes)
        fields = [
            field.view(np.int64)
            for field in (hashes, hashes % n_slots, _compute_bloom_bits(hashes))
        ]
        return pa.StructArray.from_arrays(fields, ["hash", "slot", "bits"])

    n_segments = ceil(col("a") / occurrences * tasks * SEGMENTS_PER_TASK)
    hashed = phrases.select(
        hash_phrases("lang", split("phrase", " ")).alias("place"),
        n_segments.alias("segments"),
    )
    slot_masks = (
        hashed.groupBy("place.slot").agg(bit_or("place.bits").alias("bits")).toArrow()
    )
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy().view(np.uint64)
    hot_keys = (
        hashed.where(col("segments") > 1).select("place.hash", "segments").toArrow()
    )
    return PrefixFilter(
        length,
        slots,
        hot_keys["hash"].to_numpy().view(np.uint64),
        hot_keys["segments"].to_numpy(),
    )


def count_stripes(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return merged stripes for the empty prefix and phrases under ``max_words`` words that reach ``min_count``.

    A split stripe has one row per segment. A few infrequent prefixes (Bloom filter false positives) may also appear.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    reader = spark.read.schema(MERGED_STRIPE_SCHEMA)

    # The empty prefix precedes every word, so split its stripe in proportion to the language's share of rows.
    row_share = col("count") / docs.select(F.count("*")).scalar()
    langs = (
        texts.groupBy("lang")
        .count()
        .select("lang", ceil(row_share * tasks * SEGMENTS_PER_TASK).alias("segments"))
    )
    hot_langs = langs.where(col("segments") > 1).toArrow()
    prefixes = PrefixFilter(
        0,
        ~np.zeros(1, np.uint64),
        _hash_texts(hot_langs["lang"]),
        hot_langs["segments"].to_numpy(),
    )

    pass_paths = []
    while prefixes:
        pass_paths.append(f"{scratch_path}/{prefixes.words}")
        merged = merge_stripes(_build_local_stripes(texts, prefixes), min_count)
        merged.withColumn("prefix_words", lit(prefixes.words)).write.parquet(
            pass_paths[-1]
        )
        if len(pass_paths) == max_words:
            break
        prefixes = _build_prefix_filter(
            explode_stripes(reader.parquet(pass_paths[-1])), len(pass_paths), tasks
        )
    return reader.parquet(*pass_paths)


def find_collocations(
    docs: DataFrame, min_count: int = 30, max_words: int = 4, subsumed_pct: int = 80
) -> DataFrame:
    """Find and score phrases of two to ``max_words`` words that occur at least ``min_count`` times in one ``lang``.

    The output columns are ``lang``, ``phrase``, the phrase count ``a``, the counts ``l`` and ``r`` of the left and
    right parts at its lowest-scoring split, the language's word count ``n``, and ``score``: the Dice coefficient of
    those parts in millionths, rounded down. Ties go to the first split. A phrase is dropped as subsumed if a longer
    phrase containing it has at least ``subsumed_pct`` percent of its count, even if that phrase is also dropped.

    Only ASCII letters are lowercased, and occurrences may overlap. Null text is treated as empty and a null language
    as 'und'. Duplicate rows all count, and other columns are ignored. Texts are never truncated, and each needs about
    forty times its size in memory. Empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1 and max_words at least 2")
    stripes = count_stripes(docs, min_count, max_words)
    candidates = explode_stripes(stripes.where(col("prefix_words") > 0))
    phrase_count = col("a")
    split_pos = col("cut")
    n_words = col("n_words")
    role = col("role")

    def take_words(n: Column) -> Column:
        """Return the first ``n`` words of the phrase, or the last ``-n`` words if ``n`` is negative."""
        return call_function("substring_index", col("phrase"), lit(" "), n)

    # To find the most frequent containing phrase, it is enough to check one-word extensions: the entries of the
    # phrase's own stripe, and the entries of other stripes that have it as a suffix.
    prefix_counts = (
        stripes.select(
            "lang",
            "prefix",
            "total",
            array_max(map_values("extensions")).alias("longer"),
        )
        .union(candidates.select("lang", take_words(1 - n_words), lit(0), phrase_count))
        .groupBy("lang", "prefix")
        .agg(F.sum("total").alias("total"), F.max("longer").alias("longer"))
    )

    # Replicate each language's word count across salts so the join does not send all its phrases to one task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lang_totals = (
        stripes.where(col("prefix_words") == 0)
        .groupBy("lang")
        .agg(F.sum("total").alias("n"))
    )
    lang_totals = lang_totals.withColumn(
        "salt", explode(sequence(lit(0), lit(SEGMENTS_PER_TASK * tasks - 1)))
    )

    parts_by_role = create_map(
        lit("l"),
        take_words(split_pos),
        lit("r"),
        take_words(split_pos - n_words),
        lit("whole"),
        "phrase",
    )
    decimal_type = "decimal(38,0)"
    score = call_function(
        "div",
        phrase_count.cast(decimal_type) * 2_000_000,
        col("l").cast(decimal_type) + col("r"),
    )
    return (
        candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
        .select(
            "lang",
            "phrase",
            phrase_count,
            split_pos,
            explode(parts_by_role).alias("role", "prefix"),
        )
        # The counts are already partitioned by phrase, but Spark only splits a skewed join key after a fresh shuffle.
        .join(prefix_counts.hint("rebalance"), ["lang", "prefix"])
        .groupBy("lang", "phrase", phrase_count, split_pos)
        .agg(
            F.max(when(role == "l", col("total"))).alias("l"),
            F.max(when(role == "r", col("total"))).alias("r"),
            F.max(when(role == "whole", col("longer")).otherwise(0)).alias("longer"),
        )
        .where(
            (col("longer") == 0)
            | (
                col("longer").cast(decimal_type) * 100
                < phrase_count.cast(decimal_type) * subsumed_pct
            )
        )
        .groupBy("lang", "phrase", phrase_count)
        .agg(F.min(struct(score.alias("score"), split_pos, "l", "r")).alias("weakest"))
        .withColumn("salt", pmod(F.hash("phrase"), lit(SEGMENTS_PER_TASK * tasks)))
        .join(lang_totals, ["lang", "salt"])
        .select(
            "lang",
            "phrase",
            phrase_count,
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
        )
    )


def rank_collocations(collocations: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, ordered by score, count, then phrase bytes.

    Ranks are computed in slices, so no single task sorts all of a language's phrases.
    """
    unranked = collocations.withColumn("rank", lit(1).cast("long"))
    ranked = add_running_aggregates(
        unranked, ["lang"], [desc("score"), desc("a"), "phrase"], {"rank": F.sum}
    )
    return ranked.where(col("rank") <= top).select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def top_collocations(
    spark: SparkSession, source: str, min_count: int = 30, top: int = 2000
) -> DataFrame:
    """Return the highest-scoring phrases of two to four words for each language in the documents table."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return rank_collocations(find_collocations(docs, min_count), top)
