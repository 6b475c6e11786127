from hashlib import sha256

import pytest
from pyspark.sql.functions import col, md5, when

import corpus_pipeline
from tallyhouse.cli import main
from tallyhouse.llm.__main__ import JOBS
from tests.comparing import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, row int"


@pytest.fixture
def corpus_of(spark, tmp_path):
    """Return a function that writes a source folder. Two extra document columns collide with names the jobs use."""

    def write_corpus(texts: list[tuple], labels: list[tuple], items: list[str]) -> str:
        rows = [
            (doc_id, text, None, "web", text and len(text) or 0, "extra", 1)
            for doc_id, text in texts
        ]
        tables = {
            "documents": spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(
                list(enumerate(items)), "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, corpus_of, made_up_words, warehouse
):
    clean = {
        doc_id: " ".join(made_up_words(150 + doc_id)) + "." for doc_id in range(30)
    }
    spam = {doc_id: "BUY### NOW$$$ " * (50 + doc_id) for doc_id in range(30, 60)}
    benchmark_item = "\n".join(" ".join(made_up_words(10)) + "." for _ in range(3))
    unique_line = " ".join(made_up_words(160)) + "."
    clean[29] = " ".join(made_up_words(30_000)) + "."
    injected = {
        100: clean[0],
        101: f"{clean[1]}\n{unique_line}",
        102: f"three new words {clean[2]}",
        103: " ".join([*made_up_words(70), benchmark_item, *made_up_words(70)]) + ".",
        104: None,
        105: "",
        106: " ".join([*made_up_words(70), benchmark_item, *made_up_words(70)]) + ".",
    }
    texts = [*clean.items(), *spam.items(), *injected.items(), (5, clean[5])]
    source = corpus_of(
        texts,
        [(doc_id, int(doc_id in clean)) for doc_id in range(60)],
        [benchmark_item],
    )
    encoded = corpus_pipeline.run_pipeline(spark, source, warehouse)

    stage_outputs = [
        spark.read.parquet(f"{warehouse}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{source}/documents.parquet").dtypes
        for df in stage_outputs
    )
    scored, line_deduped, near_deduped, decontaminated = (
        [row[0] for row in collect_sorted_rows(df, "doc_id")] for df in stage_outputs
    )
    assert set(scored) - {104, 105} == {*clean, 100, 101, 102, 103, 106}
    assert line_deduped == sorted([*clean, 5, 101, 102, 103, 106])
    assert near_deduped == [*clean, 101, 103, 106]
    assert decontaminated == [*clean, 101]

    expected = {**clean, 101: unique_line}
    assert collect_sorted_rows(stage_outputs[-1], "text", "n_chars") == sorted(
        (text, len(text)) for text in expected.values()
    )
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected.items()
    ]
    assert collect_sorted_rows(encoded, "doc_id", "decoded_sha256") == digests


def test_line_dedup_does_not_mask_near_duplicates_or_contamination(
    spark, corpus_of, made_up_words, tmp_path
):
    def generate_lines(count: int, words_per_line: int) -> list[str]:
        return [" ".join(made_up_words(words_per_line)) for _ in range(count)]

    original = generate_lines(12, 60)
    item = generate_lines(4, 10)
    near_duplicate = [
        f"{line} and more" if index % 2 else line for index, line in enumerate(original)
    ]
    texts = [
        original[:-1],
        original,
        near_duplicate,
        [*generate_lines(2, 40), item[1]],
        [*generate_lines(2, 40), *item],
        original,
        item,
    ]
    source = corpus_of(
        [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)],
        [],
        ["\n".join(item)],
    )

    # Simulate document 0 being rejected upstream. Documents 5 and 6 share only their IDs with the source documents.
    input_text = when(col("doc_id") > 4, md5("text")).otherwise(col("text"))
    docs = (
        spark.read.parquet(f"{source}/documents.parquet")
        .where(col("doc_id") > 0)
        .withColumn("text", input_text)
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[1:4]:
        stage(spark, docs, source).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage == [[1, 2, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 3, 5, 6]]


def test_encoding_stage_round_trips_every_text_in_large_block(
    spark, docs_of, made_up_words
):
    texts = [
        *(" ".join(made_up_words(index % 40)) for index in range(1000)),
        None,
        "",
        "日本語 😀\n\n",
    ]
    encoded = corpus_pipeline.encode_documents(spark, docs_of(texts), "")
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(encoded, "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_quality_filter_keeps_all_documents_when_label_class_is_missing(
    spark, corpus_of, labels
):
    source = corpus_of([(1, "some text"), (None, None)], labels, [])
    docs = spark.read.parquet(f"{source}/documents.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, source).count() == 2


def test_pipeline_handles_empty_corpus(spark, corpus_of):
    assert corpus_pipeline.run_pipeline(spark, corpus_of([], [], [])).collect() == []


def test_cli_runs_single_job(spark, corpus_of, warehouse):
    source = corpus_of([(1, "two words"), (2, "one")], [], [])
    options = ["--source", source, "--context-tokens", "1", "--output", warehouse]
    assert main(["document_token_counts", *options], JOBS) == 0
    assert collect_sorted_rows(spark.read.parquet(warehouse)) == [
        (1, 9, 2, True),
        (2, 3, 1, False),
    ]
