import struct
import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tests.comparing import get_physical_plan, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's 12,345  o'clock \n\n\tHe'LL go \r\n",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|endoftext",
    "Ünï 漢字かな 😀👩‍👩‍👧 e\u0301 ٣½ \x00\x1c\x1f\x85\xa0\xad\u180e\u2003\u200b\u2028\ufeff x",
    "".join(
        f"a{chr(code)}'s 1{chr(code)}."
        for code in (0x88F, 0xA7CE, *range(0x10000, 0x40000, 97))
    ),
    "a" * 30_000,
    " " * 5_000 + "end",
    "the same words again " * 20_000,
]


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir) -> str:
    return str(tokenizer_dir / tokens.MULTILINGUAL_RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path) -> tiktoken.Encoding:
    ranks = tokens.read_ranks(ranks_path)
    return tiktoken.Encoding(
        "test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_bpe_encode_word_matches_tiktoken(ranks_path):
    ranks = tokens.read_ranks(ranks_path)
    whole_word_encoding = tiktoken.Encoding(
        "whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )

    @given(st.text(min_size=1) | st.text("aeth. ", min_size=1, max_size=60))
    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    def assert_matches_tiktoken(word: str) -> None:
        assert tokens.bpe_encode_word(
            word.encode(), ranks
        ) == whole_word_encoding.encode_ordinary(word)

    assert_matches_tiktoken()


@pytest.mark.parametrize("block_words", [1, 200, 3_000_000])
def test_encoding_matches_tiktoken_and_round_trips(
    docs_of, ranks_path, library, block_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "same id"),
        (None, "no id"),
    ]
    docs_df = docs_of(rows).withColumn("token_ids", lit("clash"))
    decoded_df = tokens.decode_ids(
        tokens.encode_texts(docs_df, ranks_path, block_words=block_words), ranks_path
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(collect_sorted_rows(decoded_df), key=repr) == sorted(
        expected, key=repr
    )


def test_block_reassembly_avoids_copies_retained_in_worker_memory(ranks_path, library):
    text, n_docs = " the same words again" * 500, 500
    rows = iter([(doc_id, pa.scalar(text)) for doc_id in range(n_docs)])
    layout, *parts = tokens._build_next_block(
        rows, tokens.make_word_splitter(tokens.SPLIT_PATTERN), 4, 3_000_000
    )
    encoded_parts = list(
        tokens._encode_parts(iter(parts), tokens.read_ranks(ranks_path))
    )
    tables = pa.Table.from_pylist(
        [layout], tokens.BLOCK_PART_SCHEMA
    ), pa.Table.from_pylist(encoded_parts, tokens.ENCODED_PART_SCHEMA)

    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    token_ids = tokens._reassemble_block(*tables)["token_ids"]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes + pa.total_allocated_bytes() - arrow_bytes_before
        < token_ids.nbytes / 2
    )
    assert token_ids.to_pylist() == [library.encode_ordinary(text)] * n_docs


def test_encoded_parts_are_batched_until_byte_threshold_is_reached():
    sizes = [10] * 5_000 + [tokens.BYTES_PER_BATCH] * 2 + [10]
    parts = [
        {"block": b"b", "bucket": bucket, "lengths": b"", "ids": bytes(size)}
        for bucket, size in enumerate(sizes)
    ]
    batches = list(tokens.batch_encoded_parts(iter(parts)))
    assert [len(batch) for batch in batches] == [5_001, 1, 1]
    assert [part for batch in batches for part in batch.to_pylist()] == parts
    assert list(tokens.batch_encoded_parts(iter([]))) == []


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks_path):
    token_id_lists = [[0], None, [], [0, 50_256], [-1], [None], [1, 0]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "decoded_no int, token_ids array<int>"
    ).coalesce(1)
    decoded_rows = collect_sorted_rows(
        tokens.decode_ids(encoded_df, ranks_path), "decoded_no", "decoded"
    )
    assert [value for _, value in decoded_rows] == [
        b"!",
        None,
        b"",
        None,
        None,
        None,
        b'"!',
    ]


def test_corpus_token_digests_match_tiktoken(spark, sample, library):
    expected = []
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(doc["text"])
        digests = (
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(tokens.tokenize_documents(spark, sample)) == sorted(
        expected
    )


@pytest.mark.parametrize(("table_words", "cache_words"), [(0, 1), (5, 3), (1000, 1000)])
def test_token_counts_match_hugging_face_across_lookup_table_and_cache_sizes(
    docs_of, tokenizer_dir, table_words, cache_words
):
    path = str(tokenizer_dir / tokens.COUNTING_TOKENIZER_FILE)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (len(EDGE_CASE_TEXTS) - 1, EDGE_CASE_TEXTS[-1]),
    ]
    docs_df = docs_of(rows).withColumn("n_tokens", lit("clash"))
    counts_df = tokens.count_tokens(
        docs_df, path, table_words=table_words, cache_words=cache_words
    )
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected


def test_corpus_tokens_are_counted_without_shuffle(spark, sample, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / tokens.COUNTING_TOKENIZER_FILE))
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    counts = map(len, tokenizer.encode_batch(docs["text"], add_special_tokens=False))
    result_df = tokens.document_token_counts(spark, sample)
    assert collect_sorted_rows(result_df) == [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(docs["doc_id"], docs["text"], counts)
    ]
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("token_count(") == 1
    )


def test_empty_input_returns_empty_results(docs_of, ranks_path, tokenizer_dir):
    assert (
        tokens.decode_ids(
            tokens.encode_texts(docs_of([]), ranks_path), ranks_path
        ).collect()
        == []
    )
    assert (
        tokens.count_tokens(
            docs_of([]), str(tokenizer_dir / tokens.COUNTING_TOKENIZER_FILE)
        ).collect()
        == []
    )


def test_count_tokens_rejects_unsupported_tokenizer(docs_of, tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        tokens.count_tokens(docs_of([]), str(tokenizer_dir / "word_bpe_49k.json"))
