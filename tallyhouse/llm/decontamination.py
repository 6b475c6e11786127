"""Detect and remove documents contaminated with items from an evaluation benchmark.

A document is contaminated if one of its item-length windows has nearly the same word shingles as that item.
Windows and items get 64-bit SimHash fingerprints. Multi-index hashing over bit blocks retrieves every item within a
Hamming radius of a window (Norouzi, Punjani and Fleet, 2012), and exact weighted similarity verifies the candidates.

Fingerprinting every window of every size would cost thousands of operations per word. A window can reach the
threshold only if enough of its shingles occur somewhere in the benchmark, so only those windows are fingerprinted.
This module uses only built-in Spark functions; no Python runs on the executors.
"""

from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    map_from_entries,
    map_values,
    map_zip_with,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    UNSPACED_SCRIPTS,
    document_key,
    fetch_texts,
    apply_bloom_filter,
    union_with_originals,
)
from tallyhouse.storage import new_scratch_path

WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^" + UNSPACED_SCRIPTS + r"]]+|[\p{L}\p{M}\p{N}]"
WEIGHT_SCALE = 1000
MAX_BROADCAST_ROWS = 2_000_000

# A text span consists of ``size`` shingles of ``width`` words each.
SPAN_KEY = [*DOCUMENT_KEY, "width", "start", "size"]


def _explode_shingles(
    texts: DataFrame, shingle_words: int, widths: Column
) -> DataFrame:
    """Explode ``text`` into one row per hashed ``shingle``, with its ``position`` and ``width`` (up to ``shingle_words``).

    ``widths`` may reference the tokenized ``words`` column. Case and punctuation are ignored.
    """
    passthrough_columns = texts.drop("text").columns
    width = col("width")
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    last_start = F.size("words") - width
    tokens = [
        when(width > offset, get("words", col("position") + offset))
        for offset in range(shingle_words)
    ]
    return (
        # The first generator makes Spark compute the key once per text rather than once per shingle.
        texts.select(inline(array(struct(*passthrough_columns, words.alias("words")))))
        .withColumn("width", explode(widths))
        .withColumn(
            "position",
            explode(
                when((width > 0) & (last_start >= 0), sequence(lit(0), last_start))
            ),
        )
        .select(
            *passthrough_columns, width, "position", xxhash64(*tokens).alias("shingle")
        )
    )


def _compute_simhashes(span_shingles: DataFrame) -> DataFrame:
    """Compute each span's shingle ``weights`` and its ``simhash``, setting each bit by weighted majority vote.

    Each shingle votes with the square root of its weight. The cosine similarity that SimHash estimates is then at
    least 2J / (1 + J) for a weighted Jaccard similarity J, however skewed the weights are.
    """
    weight = col("weight")
    vote_weight = sqrt(weight * WEIGHT_SCALE).cast("long")
    votes = [
        F.sum((2 * getbit("shingle", lit(bit)) - 1) * vote_weight) for bit in range(64)
    ]
    bits = [shiftleft((vote > 0).cast("long"), bit) for bit, vote in enumerate(votes)]
    return (
        span_shingles.repartition(*SPAN_KEY)
        .groupBy(*SPAN_KEY, "shingle")
        .agg(F.sum(weight).alias("weight"))
        .groupBy(*SPAN_KEY)
        .agg(
            map_from_entries(collect_list(struct("shingle", weight))).alias("weights"),
            aggregate(
                array(*bits), lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
            ).alias("simhash"),
        )
    )


def join_hamming_neighbours(
    windows: DataFrame, items: DataFrame, n_items: int, radius: int, blocks: int
) -> DataFrame:
    """Join rows of equal ``size`` whose ``simhash`` and ``item_simhash`` are within the Hamming radius, once per pair.

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // blocks`` bits in at least one
    block. Each item is indexed under all such values of each block, so there are no false negatives.
    """
    if not 4 <= blocks <= 64:
        raise ValueError("blocks must lie between 4 and 64")
    block_radius = radius // blocks
    bit_ranges = [
        (low, high - low)
        for low, high in pairwise(64 * block // blocks for block in range(blocks + 1))
    ]
    flip_masks = [
        [mask for mask in range(1 << width) if mask.bit_count() <= block_radius]
        for _, width in bit_ranges
    ]

    def split_blocks(fingerprint: Column) -> list[Column]:
        return [
            shiftrightunsigned(fingerprint, low).bitwiseAND((1 << width) - 1)
            for low, width in bit_ranges
        ]

    index = (
        items.select(
            "*",
            posexplode(array(*split_blocks(col("item_simhash")))).alias(
                "block", "value"
            ),
        )
        .withColumn("flip", explode(lit(flip_masks)[col("block")]))
        .withColumn("value", col("value").bitwiseXOR(col("flip")))
    )
    if n_items * sum(map(len, flip_masks)) <= MAX_BROADCAST_ROWS:
        index = broadcast(index)
    else:
        index = index.hint("merge")

    diff_bits = col("simhash").bitwiseXOR(col("item_simhash"))
    first_matching_block = (
        array_position(
            array(
                *[bit_count(bits) <= block_radius for bits in split_blocks(diff_bits)]
            ),
            True,
        )
        - 1
    )
    return (
        windows.select(
            "*",
            posexplode(array(*split_blocks(col("simhash")))).alias("block", "value"),
        )
        .join(index, ["size", "block", "value"])
        .where(
            (bit_count(diff_bits) <= radius) & (col("block") == first_matching_block)
        )
        .drop("block", "value", "flip")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 17,
    blocks: int = 6,
) -> DataFrame:
    """Return one row per document and matched item: the document key, ``item_id``, ``similarity`` and ``start_word``.

    ``similarity`` is the weighted Jaccard similarity between the item and its best window, with ties going to the
    first window. Windows are truncated at the end of the text. Shingles are weighted by TF-IDF over the benchmark
    items, which downweights phrases that many items share. The default radius gives 99% recall for windows exactly
    at the default threshold, and always finds verbatim matches.

    An item shorter than ``shingle_words`` words becomes a single shingle and matches every verbatim occurrence,
    however common it is. In scripts without spaces, each character is a word. Texts are searched in full regardless
    of length. Texts and items that are null or contain no words never match, and empty input returns no rows.
    Duplicate rows in either table count once, null ids are reported as null, and other columns are ignored.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark)

    item_texts = benchmark.select(*document_key("item_id"), "text").distinct()
    item_width = array(least(F.size("words"), lit(shingle_words)))
    _explode_shingles(item_texts, shingle_words, item_width).write.parquet(
        f"{scratch_path}/item_shingles"
    )
    item_shingles = spark.read.parquet(f"{scratch_path}/item_shingles")
    is_first = col("position") == 0
    n_shingles, n_items, widths = item_shingles.agg(
        count("*"), count_if(is_first), collect_set("width")
    ).first()
    widths = lit(widths or [shingle_words])

    def compute_idf(item_frequency: Column) -> Column:
        return F.round(WEIGHT_SCALE * log1p(n_items / item_frequency)).cast("long")

    # To reach the threshold, a window must match at least as many shingles as it takes to cover that fraction of the
    # item's total weight, counting in descending weight order.
    weights = item_shingles.groupBy("shingle").agg(
        compute_idf(count_distinct(*DOCUMENT_KEY)).alias("weight")
    )
    item_window = Window.partitionBy(*DOCUMENT_KEY)
    cumulative_window = item_window.orderBy(desc("weight")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    (
        item_shingles.join(weights.hint("rebalance"), "shingle")
        .withColumn(
            "share",
            F.sum("weight").over(cumulative_window) / F.sum("weight").over(item_window),
        )
        .withColumn(
            "needed",
            (count_if(col("share") < threshold).over(item_window) + 1).cast("int"),
        )
        .withColumn("size", count("*").over(item_window).cast("int"))
        .write.parquet(f"{scratch_path}/weighted_items")
    )
    weighted_items = spark.read.parquet(f"{scratch_path}/weighted_items")
    join_strategy = "broadcast" if n_shingles <= MAX_BROADCAST_ROWS else "merge"
    shingle_index = weighted_items.groupBy("shingle", "weight").agg(
        collect_set(struct("size", "needed")).alias("sizes")
    )
    shingle_index = shingle_index.hint("rebalance").hint(join_strategy)

    _compute_simhashes(weighted_items.withColumn("start", lit(0))).select(
        struct(*DOCUMENT_KEY).alias("item"),
        "size",
        col("simhash").alias("item_simhash"),
        col("weights").alias("expected"),
    ).write.parquet(f"{scratch_path}/items")
    items = spark.read.parquet(f"{scratch_path}/items")

    # Shingles absent from the benchmark get the maximum weight, so a window starting on one never outscores the next.
    hits, size = col("hits"), col("size")
    candidate_starts = F.filter(
        hits, lambda start, i: get(hits, i + col("needed") - 1) < start + size
    )
    shingles = _explode_shingles(
        docs.select(*document_key(), "text"), shingle_words, widths
    )
    if join_strategy != "broadcast":
        shingles = apply_bloom_filter(shingles, item_shingles.select("shingle"))
    (
        shingles.join(shingle_index, "shingle")
        .select(*DOCUMENT_KEY, "width", "position", inline("sizes"))
        .groupBy(*DOCUMENT_KEY, "width", "size")
        .agg(
            sort_array(collect_list("position")).alias("hits"),
            F.min("needed").alias("needed"),
        )
        .select(
            *DOCUMENT_KEY, "width", "size", explode(candidate_starts).alias("start")
        )
        .write.parquet(f"{scratch_path}/spans")
    )
    spans = spark.read.parquet(f"{scratch_path}/spans")

    # Deduplicate identical texts, and shuffle only the range of each text that contains candidate windows.
    candidate_docs = spans.select(*DOCUMENT_KEY).distinct()
    spans = spans.groupBy("version", "width", "size", "start").agg(
        F.min("doc").alias("doc")
    )
    span_bounds = spans.groupBy(*DOCUMENT_KEY).agg(
        F.min("start").alias("first"), F.max(col("start") + size).alias("end")
    )
    weighted_shingles = (
        _explode_shingles(
            fetch_texts(docs, spans).join(span_bounds, DOCUMENT_KEY),
            shingle_words,
            widths,
        )
        .where((col("position") >= col("first")) & (col("position") < col("end")))
        .join(shingle_index, "shingle", "left")
        .select(
            *DOCUMENT_KEY,
            "width",
            "position",
            "shingle",
            coalesce("weight", compute_idf(lit(1))).alias("weight"),
        )
    )
    positions = spans.withColumn(
        "position", explode(sequence("start", col("start") + size - 1))
    )
    windows = _compute_simhashes(
        positions.join(
            weighted_shingles.hint("merge"), [*DOCUMENT_KEY, "width", "position"]
        )
    )

    def sum_weights(weight_map: Column) -> Column:
        return aggregate(map_values(weight_map), lit(0).cast("long"), add)

    union_weight = sum_weights(
        map_zip_with(
            "weights", "expected", lambda _, left, right: greatest(left, right)
        )
    )
    similarity = (
        sum_weights(col("weights")) + sum_weights(col("expected")) - union_weight
    ) / union_weight
    (
        join_hamming_neighbours(
            windows, items.drop("expected"), n_items, radius, blocks
        )
        .join(items.select("item", "expected").hint(join_strategy), "item")
        .withColumn("similarity", similarity)
        .groupBy("version", "item")
        .agg(
            F.max("similarity").alias("similarity"),
            min_by("start", struct(-col("similarity"), "start")).alias("start_word"),
        )
        .where(col("similarity") >= threshold)
        .join(candidate_docs, "version")
        .select(
            *DOCUMENT_KEY,
            nullif("item.doc", lit(NULL_ID_SENTINEL)).alias("item_id"),
            "similarity",
            "start_word",
        )
        .write.parquet(f"{scratch_path}/leaks")
    )
    return spark.read.parquet(f"{scratch_path}/leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, originals: DataFrame | None = None
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns and any duplicate clean rows.

    If lines were removed from the texts, pass their ``originals``. A row is then also dropped if its original is
    contaminated, since the remaining text may contain too little of the item to be detected.
    """
    texts, versions = union_with_originals(docs, originals)
    leaks = find_leaks(texts, benchmark)
    if originals is not None:
        # Few documents leak. Materializing them gives Spark their size, so the join can avoid shuffling the clean texts.
        scratch_path = new_scratch_path(docs.sparkSession)
        versions.join(leaks, DOCUMENT_KEY, "left_semi").select(
            "document.*"
        ).write.parquet(scratch_path)
        leaks = docs.sparkSession.read.parquet(scratch_path)
    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    return keyed_docs.join(leaks, DOCUMENT_KEY, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return every document with a contamination flag, the number of matched benchmark items, and the best match.

    Ties in similarity go to the lowest item id.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    best_match = F.min(
        struct(-col("similarity"), "item_id", "similarity", "start_word")
    )
    leaks = (
        find_leaks(docs, benchmark)
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("n_items"), best_match.alias("closest"))
    )
    return (
        docs.select("doc_id", *document_key())
        .join(leaks.hint("rebalance"), DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.similarity",
            "closest.start_word",
        )
    )
