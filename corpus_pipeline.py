"""Preprocess a text corpus: quality filtering, line and near-duplicate removal, decontamination and tokenization.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py SOURCE TARGET

The source directory contains ``documents``, ``labels`` and ``benchmark`` as Parquet, and the TOKENIZER_DIR
environment variable points to the vocabulary directory. Every stage except the last preserves its input columns
regardless of their names, processes texts of any length without truncation, and supports empty input.

Line deduplication removes the lines needed to detect near duplicates and repeated benchmark excerpts. The two
stages that follow it therefore check both the current and the original text of each document.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tallyhouse.llm import decontamination, line_dedup, near_duplicates, quality, tokens
from tallyhouse.storage import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the training split and keep the rows that meet the score threshold.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together. If no rules are learned,
    because the labels are empty or all of one class, every row is kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_rule_ensemble(
        docs, labels.where(~quality.is_held_out(col("doc_id")))
    )
    if not model.weights:
        return docs
    return docs.where(
        quality.quality_score(model, col("text")) >= quality.QUALITY_SCORE_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines from the texts and recompute ``n_chars``.

    Rows whose text is null or ends up blank are dropped. Duplicate rows count as one document, and are all kept
    with the same text.
    """
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    cleaned = line_dedup.deduplicate_lines(packed).where(
        col("text").rlike(line_dedup.NON_WHITESPACE_PATTERN)
    )
    unpacked = cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
    return (
        unpacked.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else unpacked
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, matching on current or original text.

    Texts with no words are not clustered, and duplicate rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(
        docs, originals=spark.read.parquet(f"{sf_dir}/documents.parquet")
    )


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose current or original text is contaminated with a benchmark item.

    Null text never matches, and duplicate rows are kept or dropped together.
    """
    benchmark, originals = (
        spark.read.parquet(f"{sf_dir}/{table}.parquet")
        for table in ("benchmark", "documents")
    )
    return decontamination.drop_contaminated(docs, benchmark, originals)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids, token count and the SHA-256 digest of the decoded bytes.

    Null text produces no tokens, duplicate rows are kept, and all input columns except ``doc_id`` are dropped.
    """
    ranks_path = os.path.join(
        os.environ["TOKENIZER_DIR"], tokens.MULTILINGUAL_RANKS_FILE
    )
    encoded = tokens.encode_texts(docs, ranks_path, decode=True)
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotations),
    ("bpe_encoding", encode_documents),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Run the stages in order, writing each output to a new directory under ``target`` as the next stage's input."""
    target = target or new_scratch_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source")
    parser.add_argument("target")
    arguments = parser.parse_args()
    with SparkSession.builder.appName("corpus_pipeline").config(
        "spark.ui.enabled", "false"
    ).getOrCreate() as session:
        run_pipeline(session, arguments.source, arguments.target)
