"""Byte-level helpers for Arrow text batches, for jobs that tokenize without creating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_text_blocks(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most ``block_bytes`` bytes of ``text``, not counting each slice's last row."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
    _, block_starts = np.unique(
        (sizes.cumsum() - sizes) // block_bytes, return_index=True
    )
    for start, end in pairwise([*block_starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)
        # Arrow's pool would otherwise retain the memory freed after each block, and an executor runs several workers.
        pa.default_memory_pool().release_unused()


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, from 0 to the total length. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the byte spans between consecutive offsets, returning the indices and the string dictionary."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())
