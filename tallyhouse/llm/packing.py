"""Pack tokenized documents into fixed-length training sequences, keeping padding and document splits low.

Each document first fills as many full windows as possible. The remainder is placed using Sum-of-Squares bin packing
(Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006), which picks the fill level that minimizes the sum of squared
counts of partially filled windows. This keeps some windows open at every level, so most end up exactly full.

The algorithm is online and needs only one count per level, so each task packs its own partition while tokenizing
it and no tokens are shuffled.
"""

import os
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyhouse.llm.blocks import (
    dictionary_encode_spans,
    split_text_blocks,
    flatten_text_bytes,
)
from tallyhouse.llm.tokens import COUNTING_TOKENIZER_FILE, read_byte_level_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
BLOCK_BYTES = 32 << 20
WORDS_PER_CHUNK = 512
SEQUENCE_BATCH_BYTES = 4 << 20

# Number of low bits of a sequence ID that hold its index within the partition. The high bits hold the partition ID.
SEQUENCE_BITS = 32

PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of token IDs at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Slice this piece, copying the IDs so that an open window does not keep a whole text block in memory."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


Window = list[Piece]


def fill_of(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level where adding a piece minimizes the sum of squared ``counts``. Ties go to the highest.

    Level 0 means a new window. ``counts`` is indexed from 0 to the window size and is zero at both ends.
    """
    max_level = len(counts) - 1 - length
    source_counts = counts[: max_level + 1]
    target_counts = counts[length:]
    cost_deltas = np.where(
        source_counts > 0,
        2 * (target_counts - source_counts) + 2,
        np.iinfo(np.int64).max,
    )
    cost_deltas[0] = 2 * target_counts[0] + 1
    cost_deltas[max_level] -= 1
    return max_level - int(cost_deltas[::-1].argmin())


def flush_windows(
    windows: list[Window], size: int, allowed_padding: float
) -> Iterator[Window]:
    """Flush open windows, splitting the emptiest across the others' largest gaps to reduce excess padding."""
    pending = deque(sorted(windows, key=fill_of))
    padding = sum(size - fill_of(window) for window in windows)
    while padding > allowed_padding and padding >= size:
        padding -= size
        for piece in pending.popleft():
            while len(piece.ids):
                free_slots = size - fill_of(pending[0])
                pending[0].append(piece.part(0, free_slots))
                if len(piece.ids) >= free_slots:
                    yield pending.popleft()
                piece = piece.part(free_slots)
    yield from pending


def pack_windows(
    documents: Iterable[Piece], size: int, max_padding: float, max_open: int
) -> Iterator[Window]:
    """Pack documents in input order, yielding each window as soon as it is full.

    Open windows are flushed whenever their count reaches ``max_open``, and after the last document.
    """
    counts = np.zeros(size + 1, np.int64)
    open_by_level = [[] for _ in range(size)]
    n_tokens = 0
    for document in documents:
        n_tokens += document.doc_tokens
        for start in range(0, document.doc_tokens, size):
            piece = document.part(start, start + size)
            level = choose_fill_level(counts, len(piece.ids))
            window = open_by_level[level].pop() if level else []
            window.append(piece)
            counts[level] -= bool(level)
            level += len(piece.ids)
            if level == size:
                yield window
            else:
                counts[level] += 1
                open_by_level[level].append(window)
        if counts.sum() >= max_open:
            yield from flush_windows(
                list(chain.from_iterable(open_by_level)), size, max_padding * n_tokens
            )
            counts[:], open_by_level, n_tokens = 0, [[] for _ in range(size)], 0
    yield from flush_windows(
        list(chain.from_iterable(open_by_level)), size, max_padding * n_tokens
    )


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by token ID. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())
    return byte_lengths


def find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, that is true between a visible character and a space.

    No token spans these boundaries, so splitting or joining text there does not change its token IDs. All non-ASCII
    whitespace has the lead byte C2, E1, E2 or E3, so characters with those lead bytes are never treated as visible.
    """
    space_offsets = np.flatnonzero(data[3:] == ord(" ")) + 3
    lead = data[space_offsets - 3]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = (
        (data[space_offsets - 1] > ord(" "))
        & (data[space_offsets - 2] != 0xC2)
        & ((lead < 0xE1) | (lead > 0xE3))
    )
    return is_boundary


def encode_words(
    words: pa.Array, tokenizer: Tokenizer, byte_lengths: np.ndarray
) -> pa.LargeListArray:
    """Return the token IDs of each word, concatenating words into chunks where that does not affect tokenization."""
    data, word_offsets = flatten_text_bytes(words)
    split_mask = ~find_token_boundaries(data)[word_offsets]
    split_mask[::WORDS_PER_CHUNK] = True
    ids = array("I")
    for start, end in pairwise(word_offsets[split_mask].tolist()):
        (encoding,) = tokenizer.encode_batch_fast(
            [data[start:end].tobytes().decode()], add_special_tokens=False
        )
        ids.fromlist(encoding.ids)
    ids = np.asarray(ids, TOKEN_ID_DTYPE)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(byte_lengths[ids].cumsum(), word_offsets, side="right"), ids
    )


def encode_block(
    texts: pa.Array, tokenizer: Tokenizer, byte_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the same token IDs as encoding each text directly, but tokenize only the block's distinct words."""
    data, text_offsets = flatten_text_bytes(texts)
    split_mask = find_token_boundaries(data)
    split_mask[text_offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    word_indices, words = dictionary_encode_spans(data, split_offsets)
    word_token_ids = encode_words(words, tokenizer, byte_lengths)
    for text_word_indices in np.split(
        word_indices, np.searchsorted(split_offsets, text_offsets[1:-1])
    ):
        yield word_token_ids.take(text_word_indices).values.to_numpy()


def _build_sequence_row(
    sequence_id: int, window: Window, size: int, pad_id: int
) -> dict:
    pieces, n_tokens = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else size - n_tokens, pad_id, TOKEN_ID_DTYPE
    )
    input_ids = np.concatenate([*(piece.ids for piece in window), padding]).tobytes()
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "input_ids": input_ids,
        "pieces": pieces,
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    max_padding: float = 0.002,
    max_open: int = 8192,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``n_tokens``, ``input_ids`` and ``pieces``.

    Each document is tokenized in full and terminated with ``end_id``. Every token belongs to exactly one piece.
    ``input_ids`` holds little-endian uint32 values, padded to ``size`` unless the token count is a power of two.
    Documents are split at multiples of ``size``, and elsewhere only when flushing open windows, to reduce padding
    to the fraction ``max_padding`` of the packed tokens or to less than one window. A task holds at most ``max_open``
    windows, one text block and one full document of any length in memory.

    Null or empty text produces only ``end_id``. Document IDs are passed through, so they may be null or duplicated,
    and duplicate rows are all packed. Other columns are ignored, and empty input produces no sequences. Packing
    depends on row order, so materialize shuffled input first if task retries must produce the same sequences.
    """
    if size < 1 or max_open < 1:
        raise ValueError("size and max_open must be at least 1")
    tokenizer = read_byte_level_tokenizer(tokenizer_path)
    if any(
        " " in added_token.content
        for added_token in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(f"{tokenizer_path} has a special token with a space in it")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, get_token_byte_lengths(tokenizer))
    )
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    rows_per_batch = SEQUENCE_BATCH_BYTES // (TOKEN_ID_DTYPE.itemsize * size) + 1

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for block in split_text_blocks(batch, BLOCK_BYTES):
                for doc_id, ids in zip(
                    block["doc_id"].to_pylist(),
                    encode_block(block["text"], *tokenizer_bc.value),
                ):
                    yield Piece(
                        doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token])
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        windows = enumerate(
            pack_windows(tokenize_documents(batches), size, max_padding, max_open),
            first_id,
        )
        while rows := [
            _build_sequence_row(*entry, size, pad_id)
            for entry in islice(windows, rows_per_batch)
        ]:
            yield pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, from_arrow_schema(SEQUENCE_SCHEMA)
    )


def training_sequences(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 1024,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences that fit the model's context length."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER_FILE
    )
    return pack_sequences(
        spark.read.parquet(f"{source}/documents.parquet"),
        tokenizer_path,
        context_tokens,
    )


def packed_pieces(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 1024,
) -> DataFrame:
    """Pack all documents and return each piece's location and a checksum of the token IDs stored there."""
    width = TOKEN_ID_DTYPE.itemsize
    ids = substring(
        "input_ids",
        (col("offset") * width + 1).cast("int"),
        (col("length") * width).cast("int"),
    )
    return (
        training_sequences(spark, source, tokenizer_dir, context_tokens)
        .select("sequence_id", "input_ids", inline("pieces"))
        .select(
            "doc_id",
            "start",
            "length",
            crc32(ids).alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )
