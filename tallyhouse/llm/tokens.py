"""Byte-level BPE encoding, decoding and token counting over a corpus.

A split pattern divides each text into pre-tokens (called words here), and BPE merges bytes only within a word. Words
are highly repetitive, so both jobs avoid re-encoding them. ``encode_texts`` shuffles the distinct words and encodes
each once for the whole corpus. ``count_tokens`` needs only per-word token counts and looks them up without a shuffle.
"""

import base64
import heapq
import json
import mmap
import os
import re
import sys
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain, count, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, sha2
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.normalizers import Replace
from xxhash import xxh3_64_intdigest

from tallyhouse.storage import new_scratch_path

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"

MAX_VOCABULARY_BYTES = 64 << 20
WORD_SEPARATOR = b"\xff"  # never occurs in valid UTF-8
TEXTS_PER_BATCH = 256
BYTES_PER_BATCH = 1 << 18
WORDS_PER_CHUNK = 1 << 15
MAX_CACHED_WORD_LENGTH = 48

# Tokenizer files map visible Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(NON_PRINTABLE_BYTES)
}

# A block of texts is stored as one layout row with its word positions, plus one row of words per bucket.
BLOCK_PART_SCHEMA = pa.schema(
    {
        "block": pa.binary(),
        "bucket": pa.int32(),
        "words": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "text_ends": pa.binary(),
        "positions": pa.binary(),
    }
)
ENCODED_PART_SCHEMA = pa.schema(
    {
        "block": pa.binary(),
        "bucket": pa.int32(),
        "lengths": pa.binary(),
        "ids": pa.binary(),
    }
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file with one base64 token and its rank per line. The rank is also the token id."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _build_token_byte_table(ranks_path: str) -> pa.Array:
    """Build a lookup array of token bytes, indexed by token id."""
    tokens_by_rank = {rank: token for token, rank in read_ranks(ranks_path).items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _decode(token_ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes. A null list, or one with a null or unknown id, decodes to null."""
    ids = token_ids.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_range, ids, None))
    offsets = np.concatenate([[0], token_ids.value_lengths().fill_null(0)]).cumsum()
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=token_ids.is_null()), b""
    )


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into matches of ``pattern``, exactly as the tokenizer libraries do.

    The regex module may support a newer Unicode version than those libraries, which treat newly added letters and
    digits as symbols. In the rare texts that contain them, they are masked with a placeholder symbol for matching.
    """
    compiled = regex.compile(pattern)
    alphanumeric = r"[\p{L}\p{N}]+"
    code_points = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    new_chars = Replace(Regex(alphanumeric), "").normalize_str(
        "".join(regex.findall(alphanumeric, code_points))
    )
    if not new_chars:
        return compiled.findall
    placeholders, safe_range = dict.fromkeys(map(ord, new_chars), "#"), re.compile(
        f"[\0-{chr(ord(new_chars[0]) - 1)}]*"
    )

    def split_words(text: str) -> list[str]:
        if (
            safe_range.fullmatch(text)
            or (masked := text.translate(placeholders)) == text
        ):
            return compiled.findall(text)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return split_words


def bpe_encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Candidate merges are kept in a heap, so encoding is O(n log n) even for multi-megabyte words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(
        range(1, size + 1)
    )  # indexed by token start offset; 0 once merged into the preceding token
    prev_starts = list(range(-1, size))
    merges = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merges)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start > 0 and (merged := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(merges, (ranks[merged], prev_starts[start], start, end))
        if end < size and (merged := word[start : ends[end]]) in ranks:
            heapq.heappush(merges, (ranks[merged], start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _compress_ints(values: Iterable[int]) -> bytes:
    """Compress 32-bit integers by byte plane, so that small values take little more than one byte each."""
    planes = np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return (
        zstandard.compress(planes.tobytes(), 1)
        if planes.size < BYTES_PER_BATCH
        else _compress_byte_planes(planes)
    )


def _compress_byte_planes(planes: np.ndarray) -> bytes:
    """Stream-compress the byte planes of a large array, copying only one plane at a time."""
    compressor = zstandard.ZstdCompressor(1).compressobj(planes.size)
    return b"".join(
        [
            *(compressor.compress(plane.tobytes()) for plane in planes),
            compressor.flush(),
        ]
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
        .ravel()
    )


def _allocate_mmap_array(size: int, dtype: str) -> np.ndarray:
    """Allocate a zeroed array with mmap, so freed memory returns to the OS instead of being held by an idle worker."""
    return np.frombuffer(
        mmap.mmap(-1, 1 + size * np.dtype(dtype).itemsize), dtype, size
    )


def _iter_chunk_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + WORDS_PER_CHUNK)
        for start in range(0, size, WORDS_PER_CHUNK)
    )


def _decompress_to_mmap(compressed: bytes, size: int) -> np.ndarray:
    """Decompress a block's ``size`` positions like ``_decompress_ints``, but without a second copy in memory."""
    values = _allocate_mmap_array(size, "<u4")
    reader = zstandard.ZstdDecompressor().stream_reader(compressed)
    for plane in values.view(np.uint8).reshape(-1, 4).T:
        for chunk in _iter_chunk_slices(size):
            plane[chunk] = np.frombuffer(reader.read(len(plane[chunk])), np.uint8)
    return values


def _round_robin_order(bucket_sizes: list[int]) -> np.ndarray:
    """Return the indices that interleave a block's words, given grouped by bucket, in round-robin order.

    A word's position in this order is its dictionary code. Buckets are sorted by descending frequency, so common
    words get small codes.
    """
    sizes = np.array(bucket_sizes, np.int64)
    return np.argsort(
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes),
        kind="stable",
    )


def _build_next_block(
    rows: Iterator[tuple], split_words: Callable, num_buckets: int, block_words: int
) -> list[dict]:
    """Consume one block of texts and dictionary-encode it as its distinct words and the word code at each position."""
    word_to_index = defaultdict(count().__next__)
    doc_ids = []
    text_ends = []
    word_indices = array("I")
    for doc_id, text in rows:
        word_indices.extend(
            map(word_to_index.__getitem__, split_words(text.as_py() or ""))
        )
        doc_ids.append(doc_id)
        text_ends.append(len(word_indices))
        if (
            len(word_indices) + 16 * len(doc_ids) >= block_words
            or 8 * len(word_to_index) >= block_words
        ):
            break
    if not doc_ids:
        return []

    words = list(word_to_index)
    frequencies = np.zeros(len(word_to_index), np.int64)
    word_to_index.clear()
    positions = np.asarray(word_indices)
    for chunk in _iter_chunk_slices(len(positions)):
        np.add.at(frequencies, positions[chunk], 1)
    bucket_ids = np.fromiter(
        (xxh3_64_intdigest(word.encode()) % num_buckets for word in words),
        np.int64,
        len(words),
    )
    bucket_order = np.lexsort((-frequencies, bucket_ids))
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    word_codes = np.argsort(bucket_order[_round_robin_order(bucket_sizes)])
    for chunk in _iter_chunk_slices(len(positions)):
        positions[chunk] = word_codes[positions[chunk]]

    block_id = uuid4().bytes
    parts = [
        {
            "block": block_id,
            "doc_ids": doc_ids,
            "text_ends": _compress_ints(text_ends),
            "positions": _compress_ints(positions),
        }
    ]
    for bucket, indices in zip(
        used_buckets.tolist(), np.split(bucket_order, np.cumsum(bucket_sizes))
    ):
        serialized = WORD_SEPARATOR.join(
            [words[index].encode() for index in indices.tolist()]
        )
        parts.append(
            {
                "block": block_id,
                "bucket": bucket,
                "words": zstandard.compress(serialized),
            }
        )
    return parts


def _encode_parts(parts: Iterator[dict], ranks: dict[bytes, int]) -> Iterator[dict]:
    """Yield the token ids of each part's words. Parts must be grouped by bucket so each word is encoded only once."""
    for bucket, bucket_parts in groupby(parts, itemgetter("bucket")):
        cache = {}
        for part in bucket_parts:
            words = zstandard.decompress(part["words"]).split(WORD_SEPARATOR)
            for word in words:
                if word not in cache:
                    cache[word] = array("I", bpe_encode_word(word, ranks)).tobytes()
            encoded = [cache[word] for word in words]
            lengths = [len(id_bytes) // 4 for id_bytes in encoded]
            ids = np.frombuffer(b"".join(encoded), np.uint32)
            yield {
                "block": part["block"],
                "bucket": bucket,
                "lengths": _compress_ints(lengths),
                "ids": _compress_ints(ids),
            }


def batch_encoded_parts(parts: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Group encoded parts into batches of about ``BYTES_PER_BATCH``, as parts are tiny with thousands of buckets."""
    batch, batch_bytes = [], 0
    for part in parts:
        batch.append(part)
        batch_bytes += len(part["lengths"]) + len(part["ids"])
        if batch_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, ENCODED_PART_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, ENCODED_PART_SCHEMA)


def _reassemble_block(layout: pa.Table, encoded: pa.Table) -> pa.Table:
    """Expand a block's word codes into token ids, one chunk at a time, and split them at document boundaries."""
    pa.default_memory_pool().release_unused()
    parts = encoded.sort_by("bucket").to_pylist()
    lengths = [_decompress_ints(part["lengths"]) for part in parts]
    ids = np.concatenate(
        [np.empty(0, np.uint32), *(_decompress_ints(part["ids"]) for part in parts)]
    ).view(np.int32)
    word_offsets = np.concatenate([[0], *lengths]).cumsum()
    order = _round_robin_order([len(part) for part in lengths])
    word_starts = word_offsets[order]
    word_lengths = np.diff(word_offsets)[order]

    text_offsets = np.concatenate(
        [[0], _decompress_ints(layout["text_ends"][0].as_py())]
    )
    positions = _decompress_to_mmap(
        layout["positions"][0].as_buffer(), text_offsets[-1]
    )
    token_ids = []
    for batch_start in range(0, len(text_offsets) - 1, TEXTS_PER_BATCH):
        bounds = text_offsets[batch_start : batch_start + TEXTS_PER_BATCH + 1]
        text_lengths = [
            word_lengths[positions[start:end]].sum() for start, end in pairwise(bounds)
        ]
        offsets = np.cumsum([0, *text_lengths])
        codes = positions[bounds[0] : bounds[-1]]
        output = _allocate_mmap_array(offsets[-1], "int32")
        write_offset = 0
        for chunk in _iter_chunk_slices(len(codes)):
            sizes = word_lengths[codes[chunk]]
            ends = sizes.cumsum()
            source_indices = np.repeat(
                word_starts[codes[chunk]] - ends + sizes, sizes
            ) + np.arange(ends[-1])
            output[write_offset : write_offset + ends[-1]] = ids[source_indices]
            write_offset += ends[-1]
        token_ids.append(pa.ListArray.from_arrays(offsets, output))
    return pa.table(
        {
            "doc_id": layout["doc_ids"][0].values,
            "token_ids": pa.chunked_array(token_ids),
        }
    )


def encode_texts(
    docs_df: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    block_words: int = 3_000_000,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, without special tokens, encoding each distinct word once.

    Exploding to one row per word occurrence would shuffle many times the corpus size and skew on hot keys such as
    "the". Texts are therefore processed in blocks: each block emits its deduplicated words, grouped by hash bucket,
    and stores their positions in a separate layout row. Token ids are joined back to that row and ordered by position.
    A block holds about ``block_words`` words, or fewer if it has unusually many texts or distinct words.

    Null or empty texts have no tokens. Document ids are passed through and may be null or duplicated; duplicate
    rows are preserved. Other columns are ignored. ``decode`` adds ``decoded_sha256``, the digest of the decoded
    bytes, and avoids the second Python worker per task that chaining ``decode_ids`` would need. Texts never span
    blocks, so a very long text enlarges its block. Empty input returns no rows.
    """
    spark = docs_df.sparkSession
    ranks_bc = spark.sparkContext.broadcast(read_ranks(ranks_path))
    split_words = make_word_splitter(pattern)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def build_blocks(batches):
        rows = (
            row
            for batch in batches
            for row in zip(batch["doc_id"].to_pylist(), batch["text"])
        )
        while parts := _build_next_block(rows, split_words, num_buckets, block_words):
            yield pa.RecordBatch.from_pylist(parts, BLOCK_PART_SCHEMA)
            pa.default_memory_pool().release_unused()

    # Materialize the blocks, because a retried task might choose different block boundaries. Bucket by block to
    # avoid shuffling the positions, which are most of the data. Spark reads bucketing metadata only from the
    # catalog, so register a table and drop it once the DataFrame is resolved.
    table = f"word_blocks_{uuid4().hex}"
    (
        docs_df.select(col("doc_id").cast("long"), "text")
        .mapInArrow(build_blocks, from_arrow_schema(BLOCK_PART_SCHEMA))
        .write.bucketBy(
            min(
                num_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
            "block",
        )
        .saveAsTable(table, "parquet", path=new_scratch_path(spark), compression="none")
    )
    blocks_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")

    def encode_words(batches):
        parts = (part for batch in batches for part in batch.to_pylist())
        return batch_encoded_parts(_encode_parts(parts, ranks_bc.value))

    encoded_df = (
        blocks_df.where(col("bucket").isNotNull())
        .select("block", "bucket", "words")
        .repartitionById(num_buckets, col("bucket"))
        .sortWithinPartitions("bucket")
        .mapInArrow(encode_words, from_arrow_schema(ENCODED_PART_SCHEMA))
    )
    layouts_df = blocks_df.where(col("bucket").isNull()).select(
        "block", "doc_ids", "text_ends", "positions"
    )
    cogrouped = layouts_df.groupBy("block").cogroup(encoded_df.groupBy("block"))
    if not decode:
        return cogrouped.applyInArrow(
            _reassemble_block, "doc_id long, token_ids array<int>"
        )
    token_bytes_bc = spark.sparkContext.broadcast(_build_token_byte_table(ranks_path))

    def reassemble_and_decode(layout: pa.Table, encoded: pa.Table) -> pa.Table:
        rows = _reassemble_block(layout, encoded)
        digests = []
        for chunk in rows["token_ids"].chunks:
            digests += [
                sha256(text.as_py()).hexdigest()
                for text in _decode(chunk, token_bytes_bc.value)
            ]
            pa.default_memory_pool().release_unused()
        return rows.append_column("decoded_sha256", pa.array(digests))

    return cogrouped.applyInArrow(
        reassemble_and_decode,
        "doc_id long, token_ids array<int>, decoded_sha256 string",
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The token-byte table is indexed by token id and broadcast, so the lookup is map-side and preserves token order.
    An empty list decodes to empty bytes; a null list, or one with a null or unknown id, decodes to null.
    """
    token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(
        _build_token_byte_table(ranks_path)
    )

    @arrow_udf("binary")
    def decode_token_ids(token_ids: pa.Array) -> pa.Array:
        decoded = [pa.array([], pa.binary())]
        for start in range(0, len(token_ids), TEXTS_PER_BATCH):
            decoded.append(
                _decode(token_ids.slice(start, TEXTS_PER_BATCH), token_bytes_bc.value)
            )
        texts = pa.concat_arrays(decoded)
        # Release buffers that Arrow's memory pool would otherwise retain, since each executor runs several workers.
        decoded.clear()
        pa.default_memory_pool().release_unused()
        return texts

    return encoded.withColumn("decoded", decode_token_ids("token_ids"))


def tokenize_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the multilingual vocabulary; return digests of its ids and decoded bytes."""
    ranks_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE
    )
    docs_df = spark.read.parquet(f"{source}/documents.parquet")

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            pa.string(),
        )

    return decode_ids(encode_texts(docs_df, ranks_path), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_byte_level_tokenizer(path: str) -> Tokenizer:
    """Load a plain byte-level tokenizer (standard split pattern, no normalization); disable truncation and padding."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    config = json.loads(Path(path).read_bytes())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _read_tokenizer(path: str) -> tuple[BPE, regex.Pattern]:
    """Return the BPE model of a byte-level tokenizer file and a regex matching its special tokens."""
    tokenizer = read_byte_level_tokenizer(path)
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    return tokenizer.model, regex.compile(
        "|".join(map(regex.escape, special_tokens)) or "(?!)"
    )


def _build_length_table(
    word_lengths: list[tuple[str, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Build a half-full open-addressing hash table. Each 9-byte slot holds a word's 64-bit hash and token count."""
    size = 2 * len(word_lengths) + 1
    hashes = np.zeros(size, np.uint64)
    lengths = np.zeros(size, np.uint8)
    for word, length in word_lengths:
        word_hash = xxh3_64_intdigest(word.encode())
        slot = word_hash % size
        while lengths[slot]:
            slot = (slot + 1) % size
        hashes[slot], lengths[slot] = word_hash, length
    return hashes, lengths


def _look_up_lengths(
    table: tuple[np.ndarray, np.ndarray], words: list[str]
) -> np.ndarray:
    """Look up each word's token count using vectorized linear probing. Missing words return zero."""
    hashes, lengths = table
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    slots = (word_hashes % len(hashes)).astype(np.int64)
    pending = np.arange(len(words))
    while len(pending):
        probed_slots = slots[pending]
        pending = pending[
            (lengths[probed_slots] > 0) & (hashes[probed_slots] != word_hashes[pending])
        ]
        slots[pending] = (slots[pending] + 1) % len(hashes)
    return lengths[slots]


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    sample_size: int = 2_000,
    table_words: int = 1 << 17,
    cache_words: int = 1 << 19,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, replacing any existing column of that name.

    Token counts are broadcast for the ``table_words`` most frequent words in a sample of up to ``sample_size`` texts,
    and each worker caches up to ``cache_words`` other words. These limits affect only performance, not the counts.
    Null or empty texts have no tokens, each special token counts as one, and duplicate rows are preserved. A worker
    holds all the words of one text in memory at a time, regardless of its length. Empty input returns no rows.
    """
    sc = docs_df.sparkSession.sparkContext
    bpe, special_token_pattern = _read_tokenizer(tokenizer_path)
    model_bc = sc.broadcast(bpe)
    split_words = make_word_splitter(SPLIT_PATTERN)

    def count_word_tokens(word: str) -> int:
        return len(
            model_bc.value.tokenize(
                word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
        )

    def find_frequent_words(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(split_words(text.as_py() or ""))
        words = [
            word
            for word, _ in counts.most_common(table_words)
            if len(word) <= MAX_CACHED_WORD_LENGTH
        ]
        lengths = [count_word_tokens(word) for word in words]
        yield pa.record_batch(
            {
                "word": pa.array(words, pa.string()),
                "length": pa.array(lengths, pa.int32()),
            }
        )

    fraction = min(1.0, sample_size / max(docs_df.count(), 1))
    sample_df = (
        docs_df.select("text").sample(fraction, seed=0).limit(sample_size).coalesce(1)
    )
    table_bc = sc.broadcast(
        _build_length_table(
            sample_df.mapInArrow(
                find_frequent_words, "word string, length int"
            ).collect()
        )
    )
    # A Python worker reuses its copy of a broadcast value across tasks, so this dict acts as a per-worker cache.
    worker_cache_bc = sc.broadcast({})

    def count_word_tokens_cached(word: str, cache: dict[str, int]) -> int:
        if word in cache:
            return cache[word]
        length = count_word_tokens(word)
        if len(cache) >= cache_words:
            cache.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            cache[word] = length
        return length

    @arrow_udf("long")
    def count_text_tokens(texts: pa.Array) -> pa.Array:
        cache, totals = worker_cache_bc.value, []
        for text in texts:
            segments = special_token_pattern.split(text.as_py() or "")
            words = list(chain.from_iterable(map(split_words, segments)))
            lengths = _look_up_lengths(table_bc.value, words)
            fallback_count = sum(
                count_word_tokens_cached(words[i], cache)
                for i in np.flatnonzero(lengths == 0).tolist()
            )
            totals.append(int(lengths.sum()) + fallback_count + len(segments) - 1)
        return pa.array(totals, pa.int64())

    return docs_df.withColumn("n_tokens", count_text_tokens("text"))


def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 1024,
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context window."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER_FILE
    )
    docs_df = spark.read.parquet(f"{source}/documents.parquet")
    return count_tokens(docs_df, tokenizer_path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_tokens).alias("over_limit"),
    )
