"""Classify document quality using heuristic rules and rules learned from labels.

Both kinds of rule are column expressions over statistics of the full text. A bounded sample is used only to
determine their order or weights. The corpus is then evaluated in a single pass with no shuffle.
"""

import math
import re
import time
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import add, and_
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    get,
    greatest,
    inline,
    length,
    lit,
    pandas_udf,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import evaluate_once
from tallyhouse.storage import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
BASIC_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
QUALITY_SCORE_THRESHOLD = 0.7

# A saved model has one row per rule. The first row has no bounds and stores the intercept as its weight.
RULE_SCHEMA = "rule_no int, weight double, bounds array<struct<statistic string, low double, high double>>"


def split_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, clamping the denominator to at least 1 so that 0 / 0 gives zero."""
    return numerator / greatest(denominator, lit(1))


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by any repeated 8-gram, including its first occurrence."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(REPEAT_WINDOW, current - previous) for previous, current in pairwise(starts)
    )


def compute_basic_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute ``BASIC_COUNT_COLUMNS`` for UTF-8 text, splitting only on ASCII whitespace like ``WORD_PATTERN``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS.encode())),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
    )


def add_basic_counts(docs: DataFrame) -> DataFrame:
    """Add basic count columns for the full ``text``, overwriting existing ones. Null text is treated as empty.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (nonblank lines
    that duplicate an earlier line) and ``n_repeat_words`` (see ``count_repeated_words``).
    """

    @pandas_udf(", ".join(f"{name} long" for name in BASIC_COUNT_COLUMNS))
    def compute_counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [compute_basic_counts(text or b"") for text in texts],
            columns=BASIC_COUNT_COLUMNS,
        )

    # The generator blocks predicate pushdown on these counts, so filtering on them cannot evaluate the UDF twice.
    return docs.drop(*BASIC_COUNT_COLUMNS).select(
        "*", inline(array(compute_counts(col("text").cast("binary"))))
    )


def build_default_rules() -> dict[str, Column]:
    """Return rejection conditions keyed by rule name. They require ``text`` and the ``add_basic_counts`` columns."""
    text = coalesce("text", lit(""))
    n_words = col("n_words")
    n_lines = size(split_nonblank_lines(text))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "too_short": n_words < 20,
        "repeated_passages": 100 * col("n_repeat_words") > 30 * n_words,
        "odd_word_length": ~share(col("word_chars"), n_words).between(2, 12),
        "many_symbols": share(col("n_symbols"), n_words) > 0.2,
        "repeated_lines": share(col("n_dup_lines"), n_lines) > 0.3,
        "few_words_with_letters": share(
            count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"), n_words
        )
        > 0.3,
        "mostly_capitals": share(count_matches(r"\p{Lu}{2,}"), n_words) > 0.5,
        "mostly_bullets": share(count_matches(r"(?m)^\h*+[-*•]\h"), n_lines) > 0.9,
        "trailing_ellipses": share(count_matches(r"(?m)(?:\.\.\.|…)$"), n_lines) > 0.3,
        "placeholder_text": text.rlike("(?i)lorem ipsum"),
    }


def order_by_rejection_rate(
    rule_seconds: dict[str, float], rejections: dict[frozenset[str], int]
) -> list[str]:
    """Greedily order rule names by rows rejected per second, counting only rows that pass all earlier rules.

    ``rejections`` maps each set of failed rules to its row count in the sample. Ties go to the cheaper rule.
    """
    order = []
    remaining = sorted(rule_seconds, key=rule_seconds.get)
    while remaining:
        new_rejections = Counter()
        for failed_rules, n_rows in rejections.items():
            if failed_rules.isdisjoint(order):
                new_rejections.update(dict.fromkeys(failed_rules, n_rows))
        order.append(
            max(remaining, key=lambda name: new_rejections[name] / rule_seconds[name])
        )
        remaining.remove(order[-1])
    return order


def plan_cascade(
    docs: DataFrame,
    rules: dict[str, Column],
    sample_docs: int = 2_000,
    counts: bool = True,
) -> list[str]:
    """Choose the rule order by profiling cost and rejections on a random sample of at most ``sample_docs`` rows."""
    fraction = min(1.0, sample_docs / max(docs.count(), 1))
    raw_sample = docs.sample(fraction, seed=0).limit(sample_docs)
    sample = (add_basic_counts(raw_sample) if counts else raw_sample).persist()
    try:
        failed_rules = array_compact(
            array(*[when(condition, name) for name, condition in rules.items()])
        )
        rejections = {
            frozenset(names): n_rows
            for names, n_rows in sample.groupBy(failed_rules).count().collect()
        }

        def time_condition(condition: Column) -> float:
            start_time = time.perf_counter()
            sample.select(condition.alias("rejected")).write.format("noop").mode(
                "append"
            ).save()
            return time.perf_counter() - start_time

        overhead = min(time_condition(col("text").isNull()) for _ in range(2))
        rule_seconds = {
            name: max(time_condition(condition) - overhead, 0.001)
            for name, condition in rules.items()
        }
    finally:
        sample.unpersist()
    return order_by_rejection_rate(rule_seconds, rejections)


def apply_quality_rules(
    docs: DataFrame,
    rules: dict[str, Column] | None = None,
    sample_docs: int = 2_000,
    counts: bool = True,
) -> DataFrame:
    """Add the ``add_basic_counts`` columns, ``failed_rule`` (the first rule to reject the text) and a ``kept`` flag.

    The rules run as a single CASE expression that short-circuits on the first rejection. Their order comes from
    profiling, so ``failed_rule`` may vary between runs for text that fails several rules; ``kept`` is deterministic.
    A rule that evaluates to null does not reject. The default rules reject null or empty text as too short. Duplicate
    rows are preserved, and existing columns with the output names are overwritten. Text is never truncated, so time
    and memory grow with its length. Empty input produces empty output.

    Set ``counts=False`` for custom rules that do not use the counts, to avoid running Python on the executors.
    """
    if not rules and not counts:
        raise ValueError("the standard rules need the counts")
    rules = rules or build_default_rules()
    first, *rest = plan_cascade(docs, rules, sample_docs, counts)
    cascade = reduce(
        lambda case, name: case.when(rules[name], name), rest, when(rules[first], first)
    )
    prepared_docs = add_basic_counts(docs) if counts else docs
    return prepared_docs.withColumn("failed_rule", cascade).withColumn(
        "kept", col("failed_rule").isNull()
    )


def document_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    rules = build_default_rules()
    base_failed = rules["too_short"] | rules["repeated_passages"]
    evaluated_docs = apply_quality_rules(docs.select("doc_id", "text"), rules)
    return evaluated_docs.select(
        "doc_id", *BASIC_COUNT_COLUMNS, base_failed.alias("base_failed"), "kept"
    )


class Bound(NamedTuple):
    """The condition ``low < statistic <= high``."""

    statistic: str
    low: float
    high: float


class RuleEnsemble(NamedTuple):
    """A model whose log-odds of high quality are the intercept plus the weights of all rules a text satisfies."""

    intercept: float
    weights: dict[tuple[Bound, ...], float]


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the features used by learned rules. None depends on a language's vocabulary."""
    text = coalesce(text, lit(""))

    def build_statistics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        n_words, n_lines = size(words), size(lines)

        def matches_per_word(pattern: str) -> Column:
            return share(regexp_count(text, lit(pattern)), n_words)

        consecutive_duplicates = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )
        punctuated_lines = F.filter(
            lines, lambda line: right(line, lit(1)).isin(*".?!")
        )
        features = {
            "words": n_words,
            "chars_per_word": share(length(text), n_words),
            "distinct_words": share(
                size(array_distinct(transform(words, lambda w: xxhash64(w)))), n_words
            ),
            "stuttered_words": share(size(consecutive_duplicates), n_words),
            "capital_runs": matches_per_word(r"\p{Lu}{2,}"),
            "digit_runs": matches_per_word(r"[0-9]+"),
            "symbol_runs": matches_per_word(f"[{SYMBOLS}]+"),
            "sentence_marks": matches_per_word(r"[.?!]+"),
            "words_per_line": share(n_words, n_lines),
            "distinct_lines": share(size(array_distinct(lines)), n_lines),
            "chars_in_distinct_lines": share(
                length(array_join(array_distinct(lines), "\n")), length(text)
            ),
            "finished_lines": share(size(punctuated_lines), n_lines),
        }
        return struct(
            *[value.cast("double").alias(name) for name, value in features.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return evaluate_once(
        struct(all_words.alias("words"), split_nonblank_lines(text).alias("lines")),
        build_statistics,
    )


def parse_tree_paths(
    description: str, feature_names: list[str]
) -> Iterator[tuple[Bound, ...]]:
    """Parse a Spark tree's ``toDebugString`` and yield the decision path to each node, with one bound per feature."""
    path = []
    for indent, feature, relation, threshold in re.findall(
        r"( +)\w+ \(feature (\d+) (<=|>) (\S+)\)", description
    ):
        name = feature_names[int(feature)]
        limit = float(threshold)
        path = [(depth, bound) for depth, bound in path if depth < len(indent)]
        path.append(
            (
                len(indent),
                (
                    Bound(name, limit, math.inf)
                    if relation == ">"
                    else Bound(name, -math.inf, limit)
                ),
            )
        )
        merged_bounds = {}
        for _, bound in path:
            _, low, high = merged_bounds.get(bound.statistic, bound)
            merged_bounds[bound.statistic] = Bound(
                bound.statistic, max(low, bound.low), min(high, bound.high)
            )
        yield tuple(sorted(merged_bounds.values()))


def build_rule_condition(rule: tuple[Bound, ...], statistics: Column) -> Column:
    lower_bounds = [statistics[name] > low for name, low, _ in rule if low > -math.inf]
    upper_bounds = [
        statistics[name] <= high for name, _, high in rule if high < math.inf
    ]
    return reduce(and_, lower_bounds + upper_bounds)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    trees: int = 20,
    depth: int = 4,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a sparse rule ensemble that predicts ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    Candidate rules are the decision paths of a small random forest; lasso logistic regression selects among them.
    Training uses at most ``max_rows`` labelled documents with the lowest ID hashes, so the model is independent of
    input partitioning. Null IDs and labels other than 0 and 1 are ignored, and rows are deduplicated.
    If either class is missing, the model has no rules and scores every text with the smoothed positive rate.
    """
    label = col("quality").cast("double")
    valid_labels = labels.where(label.isin(0, 1)).select("doc_id", label.alias("label"))
    sampled_labels = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "label").limit(max_rows)
    )

    # Both fits run many small jobs, so materialize each input as a single file to truncate its lineage.
    spark = docs.sparkSession
    scratch = new_scratch_path(spark)
    (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "label", compute_text_statistics(col("text")).alias("statistics")
        )
        .distinct()
        .orderBy(xxhash64("doc_id"), "label", "statistics")
        .limit(max_rows)
        .write.parquet(f"{scratch}/examples")
    )
    examples = spark.read.parquet(f"{scratch}/examples").coalesce(1)
    label_counts = Counter(dict(examples.groupBy("label").count().collect()))
    prior = RuleEnsemble(math.log((label_counts[1] + 1) / (label_counts[0] + 1)), {})
    if len(label_counts) < 2:
        return prior

    feature_names = examples.schema["statistics"].dataType.names
    features = array(*[col("statistics")[name] for name in feature_names])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=128, seed=0)
    forest_model = forest.fit(
        examples.select("label", array_to_vector(features).alias("features"))
    )
    rules = sorted(
        {
            rule
            for tree in forest_model.trees
            for rule in parse_tree_paths(tree.toDebugString, feature_names)
        }
    )
    if not rules:
        return prior

    # Aggregate examples with the same label and matching rules into one weighted row for the regression.
    indicators = array(
        *[build_rule_condition(rule, col("statistics")) for rule in rules]
    ).cast("array<double>")
    patterns = examples.groupBy("label", indicators.alias("holding")).count()
    patterns.coalesce(1).sortWithinPartitions("label", "holding").write.parquet(
        f"{scratch}/patterns"
    )
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        weightCol="count",
    )
    lasso_model = lasso.fit(
        spark.read.parquet(f"{scratch}/patterns").withColumn(
            "features", array_to_vector("holding")
        )
    )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def quality_score(model: RuleEnsemble, text: Column) -> Column:
    """Return a column expression for the probability that the text is high quality. Null is scored as empty text.

    Statistics are computed over the full text regardless of length, with all of its words held in memory.
    """

    def compute_log_odds(statistics: Column) -> Column:
        terms = [
            when(build_rule_condition(rule, statistics), weight).otherwise(0.0)
            for rule, weight in model.weights.items()
        ]
        return aggregate(array(lit(model.intercept), *terms), lit(0.0), add)

    return 1 / (
        1 + exp(-evaluate_once(compute_text_statistics(text), compute_log_odds))
    )


def save_rule_ensemble(spark: SparkSession, model: RuleEnsemble, path: str) -> None:
    """Write the model to a new directory as a Parquet table with schema ``RULE_SCHEMA``."""
    rules = [((), model.intercept), *model.weights.items()]
    rows = [
        (rule_no, weight, list(rule)) for rule_no, (rule, weight) in enumerate(rules)
    ]
    spark.createDataFrame(rows, RULE_SCHEMA).repartition(1).write.parquet(path)


def load_rule_ensemble(spark: SparkSession, path: str) -> RuleEnsemble:
    """Load a saved model, restoring the original rule order so that scores are bit-for-bit identical."""
    intercept, *rules = sorted(spark.read.schema(RULE_SCHEMA).parquet(path).collect())
    return RuleEnsemble(
        intercept.weight,
        {tuple(map(Bound._make, rule.bounds)): rule.weight for rule in rules},
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def document_quality_scores(
    spark: SparkSession, source: str, min_score: float = QUALITY_SCORE_THRESHOLD
) -> DataFrame:
    """Fit a model on the training split, then score every document and predict its quality label."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    model = fit_rule_ensemble(docs, labels.where(~is_held_out(col("doc_id"))))
    scored_docs = docs.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        quality_score(model, col("text")).alias("score"),
    )
    return scored_docs.withColumn("predicted", (col("score") >= min_score).cast("int"))


def train_quality_model(spark: SparkSession, source: str, model_dir: str) -> DataFrame:
    """Fit a model on the training split, save it to a new directory and return its rules."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    save_rule_ensemble(
        spark,
        fit_rule_ensemble(docs, labels.where(~is_held_out(col("doc_id")))),
        model_dir,
    )
    return spark.read.parquet(model_dir)


def score_with_quality_model(
    spark: SparkSession,
    source: str,
    model_dir: str,
    min_score: float = QUALITY_SCORE_THRESHOLD,
) -> DataFrame:
    """Score every document with a saved model. Requires no labels and no shuffle."""
    score = quality_score(load_rule_ensemble(spark, model_dir), col("text"))
    scored_docs = spark.read.parquet(f"{source}/documents.parquet").select(
        "doc_id", score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= min_score).cast("int"))
