import math
import re
import zlib

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql.functions import col, lit, raise_error, upper, when

from tallyhouse.llm import quality
from tallyhouse.llm.quality import Bound, RuleEnsemble
from tests.comparing import get_physical_plan, collect_sorted_rows


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_starts = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(8)
    }
    repeated_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        repeated_lines,
        len(repeated_positions),
    )


def test_basic_counts_match_python_reference(docs_of, rng):
    fragments = [
        "a ",
        "a ",
        "a ",
        "é😀 ",
        "\n",
        "\r\n",
        "\x0b",
        "#",
        "\xa0",
        "\x1c",
        "\x85",
    ]
    texts = [None, "", " \n \n", "a " * 8, "a " * 9, "x " * 200_000]
    texts += [
        "".join(rng.choices(fragments, [20] * 4 + [9] + [1] * 6, k=rng.randrange(90)))
        for _ in range(300)
    ]
    counts_df = quality.add_basic_counts(
        docs_of(texts).withColumn("n_words", lit("clash"))
    )
    assert collect_sorted_rows(counts_df, "doc_id", *quality.BASIC_COUNT_COLUMNS) == [
        (n, *reference_counts(t)) for n, t in enumerate(texts)
    ]


def test_each_default_rule_rejects_matching_text(docs_of, made_up_words):
    words = made_up_words(40)
    text_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:8]),
        "odd_word_length": " ".join(word * 4 for word in words),
        "many_symbols": " ".join(f"#{word}" for word in words),
        "repeated_lines": "\nmenu\n".join(words),
        "few_words_with_letters": " ".join(
            f"{word} {index}" for index, word in enumerate(words)
        ),
        "mostly_capitals": " ".join(words).upper(),
        "mostly_bullets": "\n".join(
            f"- {' '.join(words[n : n + 4])}" for n in range(0, 40, 4)
        ),
        "trailing_ellipses": "...\n".join(words),
        "placeholder_text": " ".join(["Lorem ipsum", *words]),
    }
    result_df = quality.apply_quality_rules(docs_of(list(text_by_rule.values())))
    assert collect_sorted_rows(result_df, "doc_id", "failed_rule", "kept") == [
        (n, name, not name) for n, name in enumerate(text_by_rule)
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds_by_rule = {
        "cheap": 1.0,
        "twin": 2.0,
        "dear": 10.0,
        "rare": 4.0,
        "idle": 0.5,
    }
    rejections = {
        frozenset({"cheap", "twin"}): 30,
        frozenset({"dear"}): 50,
        frozenset({"rare"}): 4,
        frozenset(): 900,
    }
    assert quality.order_by_rejection_rate(seconds_by_rule, rejections) == [
        "cheap",
        "dear",
        "rare",
        "idle",
        "twin",
    ]


def test_rules_short_circuit_after_first_rejection(docs_of, monkeypatch):
    rules = {
        "trap": when(col("n_words") < 2, raise_error("reached")),
        "short": col("n_words") < 2,
    }
    rules["trap"] = rules["trap"].cast("boolean")
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: ["short", "trap"])
    result_df = quality.apply_quality_rules(docs_of(["one", "two words"]), rules)
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [(0, False), (1, True)]


def test_plan_cascade_puts_only_rejecting_rule_first(docs_of):
    rules = {
        "never": col("n_words") < 0,
        "unknown": lit(None).cast("boolean"),
        "often": col("n_words") < 2,
    }
    assert quality.plan_cascade(docs_of(["one", "two words"]), rules)[0] == "often"


def test_rules_without_counts_avoid_python_udfs(docs_of):
    docs_df = docs_of(["calm", "LOUD", None])
    rules = {"shouting": col("text") == upper("text")}
    result_df = quality.apply_quality_rules(docs_df, rules, counts=False)
    assert collect_sorted_rows(result_df) == [
        (0, "calm", None, True),
        (1, "LOUD", "shouting", False),
        (2, None, None, True),
    ]
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Python" in get_physical_plan(quality.apply_quality_rules(docs_df, rules))
    with pytest.raises(ValueError, match="need the counts"):
        quality.apply_quality_rules(docs_df, counts=False)


def test_rules_handle_nulls_duplicates_column_collisions_and_empty_input(docs_of):
    docs_df = docs_of([(None, None), (1, ""), (1, "")]).withColumn("kept", lit("clash"))
    assert collect_sorted_rows(
        quality.apply_quality_rules(docs_df), "doc_id", "kept"
    ) == [(None, False), (1, False), (1, False)]
    assert quality.apply_quality_rules(docs_of([])).collect() == []


def test_rules_keep_good_documents_and_reject_bad_ones(spark, sample):
    rows_by_id = {
        row.doc_id: row
        for row in quality.document_quality_rules(spark, sample).collect()
    }
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    matches_label = [
        row.kept == is_good for row, is_good in labelled_rows if not row.base_failed
    ]
    assert sum(matches_label) >= 0.98 * len(matches_label)


def test_tree_paths_become_rules_with_one_bound_per_statistic():
    debug_string = """A tree of depth 2
  If (feature 1 <= 5.0)
   If (feature 1 <= 1.0E-4)
    Predict: 0.0
   Else (feature 1 > 1.0E-4)
    Predict: 1.0
  Else (feature 1 > 5.0)
   If (feature 0 <= 2.0)
    Predict: 0.0
"""
    assert list(quality.parse_tree_paths(debug_string, ["a", "b"])) == [
        (("b", -math.inf, 5),),
        (("b", -math.inf, 0.0001),),
        (("b", 0.0001, 5),),
        (("b", 5, math.inf),),
        (("a", -math.inf, 2), ("b", 5, math.inf)),
    ]


def test_model_compiles_to_native_column_expression(docs_of):
    model = RuleEnsemble(
        -1.0,
        {
            (Bound("words", 1, 3),): 2.0,
            (Bound("words", 2, 9), Bound("digit_runs", 0, 1)): 0.5,
        },
    )
    docs_df = docs_of([None, "", "a b", "a b 3", "w " * 100_000]).repartition(1)
    scores_df = docs_df.select("doc_id", quality.quality_score(model, col("text")))
    expected = [1 / (1 + math.exp(-log_odds)) for log_odds in (-1, -1, 1, 1.5, -1)]
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected
    )
    assert "Python" not in get_physical_plan(scores_df)


def test_model_save_load_round_trip(spark, tmp_path):
    length_bound = Bound("words", 100.0, math.inf)
    diversity_bound = Bound("distinct_words", -math.inf, 0.8)
    for index, model in enumerate(
        [
            RuleEnsemble(
                -1 / 3, {(length_bound, diversity_bound): 0.1, (length_bound,): -2.0}
            ),
            RuleEnsemble(0.0, {}),
        ]
    ):
        quality.save_rule_ensemble(spark, model, f"{tmp_path}/{index}")
        loaded = quality.load_rule_ensemble(spark, f"{tmp_path}/{index}")
        assert loaded == model and list(loaded.weights) == list(model.weights)


def test_saved_model_scores_corpus_without_labels(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert quality.train_quality_model(spark, sample, f"{tmp_path}/model").count() > 1
    scores_df = quality.score_with_quality_model(
        spark, str(tmp_path), f"{tmp_path}/model"
    )
    assert "Exchange" not in get_physical_plan(scores_df)
    retrained_scores = collect_sorted_rows(
        quality.document_quality_scores(spark, sample), *scores_df.columns
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, pytest.approx(score), predicted)
        for doc_id, score, predicted in retrained_scores
    ]


def test_classifier_is_accurate_on_held_out_labels(spark, sample):
    rows_by_id = {
        row.doc_id: row
        for row in quality.document_quality_scores(spark, sample).collect()
    }
    assert len(rows_by_id) == pq.read_metadata(f"{sample}/documents.parquet").num_rows
    for row in rows_by_id.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    labels = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    for true_class in (0, 1):
        correct = [
            rows_by_id[label["doc_id"]].predicted == true_class
            for label in labels
            if label["quality"] == true_class
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_model_is_sparse_and_ignores_duplicates_invalid_labels_and_partitioning(
    spark, docs_of, made_up_words
):
    texts = [
        " ".join(made_up_words(30 + n)) if n % 2 else "BUY!! " * (30 + n)
        for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)]
    clean_labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    baseline_model = quality.fit_rule_ensemble(docs_of(texts), clean_labels_df, trees=4)
    dirty_docs_df = docs_of(
        [*enumerate(texts), *enumerate(texts[:9]), (None, "x"), (77, None)]
    )
    dirty_docs_df = dirty_docs_df.withColumn("label", lit(0))
    dirty_labels = [*labels, *labels[:5], (None, 1), (77, None), (3, 9), (99, 1)]
    dirty_labels = spark.createDataFrame(
        dirty_labels, "doc_id long, quality int"
    ).withColumn("text", lit("clash"))
    assert (
        quality.fit_rule_ensemble(dirty_docs_df.repartition(5), dirty_labels, trees=4)
        == baseline_model
    )
    assert 0 < len(baseline_model.weights) <= 8


def test_model_falls_back_to_prior_when_a_class_is_missing(spark, docs_of):
    labels_df = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    assert quality.fit_rule_ensemble(docs_of(["a", None]), labels_df) == (
        math.log(3),
        {},
    )
    assert quality.fit_rule_ensemble(docs_of([]), labels_df) == (0, {})


def split_words_and_lines(text: str) -> tuple[list[str], list[str]]:
    return re.findall(quality.WORD_PATTERN, text), [
        line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)
    ]


def reference_statistics(text: str) -> dict[str, float]:
    words, lines = split_words_and_lines(text)
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    return {
        "words": len(words),
        "chars_per_word": len(text) / n_words,
        "distinct_words": len(set(words)) / n_words,
        "stuttered_words": sum(
            first == second for first, second in zip(words, words[1:])
        )
        / n_words,
        "capital_runs": len(regex.findall(r"\p{Lu}\p{Lu}+", text)) / n_words,
        "digit_runs": len(re.findall("[0-9]+", text)) / n_words,
        "symbol_runs": len(re.findall("[#*$%&|<>]+", text)) / n_words,
        "sentence_marks": len(re.findall("[.?!]+", text)) / n_words,
        "words_per_line": len(words) / n_lines,
        "distinct_lines": len(set(lines)) / n_lines,
        "chars_in_distinct_lines": len("\n".join(set(lines))) / (len(text) or 1),
        "finished_lines": sum(line[-1] in ".?!" for line in lines) / n_lines,
    }


def passes_reference_filter(text: str) -> bool:
    words, lines = split_words_and_lines(text)
    n_words, chars, symbols, repeated_lines, repeated_words = reference_counts(text)
    return (
        n_words >= 20
        and 10 * repeated_words <= 3 * n_words
        and 2 * n_words <= chars <= 12 * n_words
        and 5 * symbols <= n_words
        and 10 * repeated_lines <= 3 * len(lines)
        and 10 * sum(not any(map(str.isalpha, word)) for word in words) <= 3 * n_words
        and reference_statistics(text)["capital_runs"] <= 0.5
        and 10 * sum(line.lstrip()[:2] in ("- ", "* ", "• ") for line in lines)
        <= 9 * len(lines)
        and 10 * sum(line.endswith(("...", "…")) for line in lines) <= 3 * len(lines)
        and "lorem ipsum" not in text.lower()
    )


def test_statistics_scores_and_filter_results_match_python_reference(docs_of, sample):
    texts = [
        *pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist(),
        "",
        "ÉÉ ÉÉ 12 ##?!\n\nx.\nx.",
    ]
    length_bound = Bound("words", 100, math.inf)
    diversity_bound = Bound("distinct_words", 0.5, 0.8)
    model = RuleEnsemble(
        -1.0, {(length_bound,): 0.5, (length_bound, diversity_bound): 2.0}
    )
    text_col = col("text")
    result_df = quality.apply_quality_rules(docs_of(texts), sample_docs=50)
    actual = collect_sorted_rows(
        result_df.select(
            "doc_id",
            quality.compute_text_statistics(text_col),
            quality.quality_score(model, text_col),
            "kept",
        )
    )
    for text, (_, statistics, score, kept) in zip(texts, actual, strict=True):
        expected = reference_statistics(text)
        log_odds = -1 + (expected["words"] > 100) * (
            0.5 + 2 * (0.5 < expected["distinct_words"] <= 0.8)
        )
        assert statistics.asDict() == pytest.approx(expected)
        assert score == pytest.approx(
            1 / (1 + math.exp(-log_odds))
        ) and kept == passes_reference_filter(text)
