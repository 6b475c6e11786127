from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.packing import (
    Piece,
    choose_fill_level,
    encode_block,
    fill_of,
    pack_sequences,
    pack_windows,
    get_token_byte_lengths,
)
from tallyhouse.llm.tokens import COUNTING_TOKENIZER_FILE
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir) -> str:
    return str(tokenizer_dir / COUNTING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_documents(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def assert_each_token_packed_once(
    windows: list[list[Piece]], lengths: list[int], window_size: int
) -> None:
    pieces = [piece for window in windows for piece in window]
    assert all(0 < fill_of(window) <= window_size for window in windows)
    assert all(len(piece.ids) and piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids.tolist()
    )
    assert packed_tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_choose_fill_level_minimizes_sum_of_squares(rng):
    window_size, fill_levels = 12, []

    def compute_sum_of_squares(level: int, length: int) -> int:
        counts = Counter(fill_levels) - Counter([level]) + Counter([level + length])
        return sum(
            window_count**2
            for fill_level, window_count in counts.items()
            if fill_level < window_size
        )

    for length in rng.choices(range(1, window_size + 1), k=2000):
        candidate_levels = [
            level for level in {0, *fill_levels} if level + length <= window_size
        ]
        expected = min(
            candidate_levels,
            key=lambda level: (compute_sum_of_squares(level, length), -level),
        )
        assert (
            choose_fill_level(
                np.bincount(np.array(fill_levels, int), minlength=window_size + 1),
                length,
            )
            == expected
        )
        fill_levels = list((Counter(fill_levels) - Counter([expected])).elements())
        fill_levels += [expected + length] * (expected + length < window_size)


def test_sum_of_squares_heuristic_avoids_best_fit_padding_without_splitting(rng):
    """Best fit packs four length-2 pieces into a window of 9, although 2 + 2 + 2 + 3 and 3 + 3 + 3 need no padding."""
    lengths = rng.choices([2, 3], k=9000)
    windows = list(
        pack_windows(make_documents(lengths), 9, max_padding=1, max_open=1000)
    )
    assert_each_token_packed_once(windows, lengths, 9)
    assert (
        sum(map(len, windows)) == len(lengths) and 9 * len(windows) - sum(lengths) < 100
    )


@pytest.mark.parametrize("max_open", [40, 10_000])
def test_splits_documents_to_stay_within_max_padding(max_open):
    lengths = [60, 160] * 200
    windows = list(
        pack_windows(make_documents(lengths), 100, max_padding=0.01, max_open=max_open)
    )
    assert_each_token_packed_once(windows, lengths, 100)
    assert 100 * len(windows) <= 1.01 * sum(lengths)


def test_encode_block_matches_reference_tokenizer(rng, tokenizer_path, ids_of):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        " ",
        "　",
        "\0",
        "'s",
        "'",
        "12",
    ]
    parts += [
        "the",
        "Word",
        "é",
        "à",
        "ß",
        "日本",
        "€",
        "😀",
        ".",
        "<|endoftext|>",
        "<|endof",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + [
        None
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for block in (texts, [None, ""]):
        encoded = encode_block(
            pa.array(["skipped", *block], pa.string())[1:],
            tokenizer,
            get_token_byte_lengths(tokenizer),
        )
        assert [ids.tolist() for ids in encoded] == list(map(ids_of, block))


def test_packed_sequences_round_trip_edge_case_documents(
    docs_of, made_up_words, tokenizer_path, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 2000)
    rows = [(doc_id, " ".join(made_up_words(doc_id % 37))) for doc_id in range(200)]
    rows += [
        (None, "no id"),
        (300, None),
        (301, "twice"),
        (301, "twice"),
        (302, "long text " * 50_000),
    ]
    docs = docs_of(rows).withColumns(
        {name: lit(1) for name in ("pieces", "sequence_id", "start")}
    )
    sequences = pack_sequences(docs, tokenizer_path, size=100, end_id=7, pad_id=9)
    assert "Exchange" not in get_physical_plan(sequences)

    actual = Counter()
    for sequence in sequences.collect():
        ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            tokens = enumerate(ids[piece.offset : offset], piece.start)
            actual.update((piece.doc_id, piece.doc_tokens, *token) for token in tokens)
        assert offset == sequence.n_tokens
        assert ids[offset:] == (
            [] if offset in (1, 2, 4, 8, 16, 32, 64) else [9] * (100 - offset)
        )
    expected_tokens = [(doc_id, [*ids_of(text), 7]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected_tokens
        for token in enumerate(ids)
    )


def test_pads_sequence_unless_length_is_power_of_two(docs_of, tokenizer_path):
    for text, expected_length in (("a b c", 4), ("a b", 1024)):
        assert (
            len(pack_sequences(docs_of([text]), tokenizer_path).first().input_ids)
            == 4 * expected_length
        )


def test_empty_input_returns_no_rows(docs_of, tokenizer_path):
    assert pack_sequences(docs_of([]), tokenizer_path).collect() == []


def test_sample_corpus_is_packed_losslessly_with_little_padding(spark, sample, ids_of):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected_tokens = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    packed_counts = Counter()
    spans = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        crc,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_sorted_rows(packing.packed_pieces(spark, sample)):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(expected_tokens[doc_id]),
        )
        assert crc == crc32(expected_tokens[doc_id][start : start + length].tobytes())
        packed_counts[doc_id] += length
        spans[sequence_id].extend(range(offset, offset + length))
    assert packed_counts == {
        doc_id: len(ids) for doc_id, ids in expected_tokens.items()
    }
    assert all(sorted(span) == list(range(len(span)))[:1024] for span in spans.values())
    assert 1024 * len(spans) < 1.003 * packed_counts.total()
