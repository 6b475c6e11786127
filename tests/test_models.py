from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.models.behaviour import (
    SEGMENT_MEASURES,
    customer_segmentation_model,
    unusual_activity_model,
)
from tallyhouse.models.scorecards import (
    alert_triage_model,
    build_credit_conduct_features,
    credit_decision_model,
    credit_score_model,
)
from tallyhouse.quality.checks import current_records
from tests.comparing import collect_sorted_rows


def compute_roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    ranks = score.astype(float).fillna(-np.inf).rank()
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize(
    ("job", "name", "table", "baseline"),
    [
        (alert_triage_model, "alert_triage", "alerts", "risk_score"),
        (
            credit_decision_model,
            "credit_decision",
            "credit_applications",
            "score_value",
        ),
    ],
)
def test_holdout_auc_exceeds_baseline(
    spark, large_sample, warehouse, job, name, table, baseline
):
    records_df = current_records(spark, large_sample, table)
    result_df = job(spark, large_sample, warehouse)
    join_key = result_df.columns[0]
    probability_col = result_df.columns[-1]
    scored_pdf = result_df.join(
        records_df.select(join_key, baseline), join_key, "full"
    ).toPandas()
    assert (
        scored_pdf[join_key].is_unique
        and scored_pdf[probability_col].between(0, 1).all()
    )

    holdout_pdf = scored_pdf[scored_pdf.split == "test"]
    model_auc, baseline_auc = (
        compute_roc_auc(holdout_pdf.label == 1, holdout_pdf[column])
        for column in (probability_col, baseline)
    )
    assert model_auc > baseline_auc + 0.03
    reported_metrics = spark.read.parquet(f"{warehouse}/{name}_quality").first()
    assert (reported_metrics.test_auc, reported_metrics.baseline_auc) == pytest.approx(
        (model_auc, baseline_auc), abs=0.005
    )


def test_credit_score_outperforms_bureau_score_on_holdout(
    spark, large_sample, warehouse
):
    scores_df = current_records(spark, large_sample, "credit_scores").where(
        col("record_date") <= date(2024, 9, 30)
    )
    bureau_df = scores_df.groupBy("customer_id").agg(
        F.max("score_value").alias("bureau")
    )
    scored_pdf = (
        credit_score_model(spark, large_sample, warehouse)
        .join(bureau_df, "customer_id", "left")
        .toPandas()
    )
    assert scored_pdf.score.between(0, 999).all()
    holdout_pdf = scored_pdf[scored_pdf.split == "test"]
    assert compute_roc_auc(holdout_pdf.label == 0, holdout_pdf.score) > compute_roc_auc(
        holdout_pdf.label == 0, holdout_pdf.bureau
    )
    metadata_df = (
        spark.read.parquet(f"{warehouse}/internal_credit_scores")
        .select("score_date", "model_version")
        .distinct()
    )
    assert collect_sorted_rows(metadata_df) == [(date(2024, 9, 30), "v00001")]


def test_credit_conduct_features_exclude_data_after_observation_date(spark, source_of):
    observation_date = date(2024, 9, 30)
    source = source_of(
        bank_accounts=[
            {"account_id": 1, "extract_date": observation_date},
            {"account_id": 1, "status": "default"},
        ],
        bank_transactions=[{"txn_date": observation_date}, {"status": "failed"}],
        risk_records=[
            {"record_date": observation_date, "score_value": 500},
            {"score_value": 900},
        ],
    )
    features_df = build_credit_conduct_features(spark, source, observation_date)
    assert collect_sorted_rows(
        features_df, "accounts_in_arrears", "txn_count", "failed_count", "bureau_score"
    ) == [(0, 1, 0, 500)]


def test_holdout_labels_do_not_leak_and_unseen_categories_are_scored(spark, source_of):
    def score_alerts(holdout_status: str) -> list[float]:
        training_alerts = [
            {
                "alert_date": datetime(2024, 8, 1),
                "risk_score": 10 * rank,
                "status": status,
            }
            for rank, status in enumerate(["false_positive"] * 6 + ["closed"] * 4)
        ]
        holdout_alerts = [{"alert_type": "never_seen", "status": holdout_status}] * 2
        result_df = alert_triage_model(
            spark, source_of(aml_alerts=training_alerts + holdout_alerts)
        )
        return [
            probability
            for _, probability in collect_sorted_rows(
                result_df, "alert_id", "genuine_probability"
            )
        ]

    probabilities = score_alerts("closed")
    assert probabilities == pytest.approx(score_alerts("false_positive"))
    assert probabilities[0] < probabilities[-1] == probabilities[-2] < probabilities[9]


def test_saved_model_scores_new_data_without_retraining(spark, source_of, warehouse):
    def make_application(score: int, status: str | None = None) -> dict:
        return {
            "record_type": "application",
            "record_date": date(2024, 2, 1),
            "score_value": score,
            "status": status,
        }

    training_records = [
        make_application(900, "approved"),
        make_application(200, "declined"),
    ] * 5
    training_scores_df = credit_decision_model(
        spark, source_of(risk_records=training_records), warehouse
    )
    pending_source = source_of(risk_records=[make_application(900)])
    scored_df = credit_decision_model(
        spark, pending_source, warehouse, model_version="v00001"
    )
    assert (
        collect_sorted_rows(scored_df)[0][-1]
        == collect_sorted_rows(training_scores_df)[0][-1]
        > 0.9
    )


def test_probability_defaults_to_half_without_training_data(spark, source_of):
    result_df = credit_decision_model(
        spark, source_of(risk_records=[{"record_type": "application"}])
    )
    assert collect_sorted_rows(result_df) == [
        (1, "unlabelled", None, pytest.approx(0.5))
    ]


def test_segments_explain_most_of_the_variance(spark, sample, warehouse):
    segments_pdf = customer_segmentation_model(spark, sample, warehouse).toPandas()
    assert (
        len(segments_pdf)
        == current_records(spark, sample, "customers").where(col("is_active")).count()
    )
    features = np.log1p(segments_pdf[list(SEGMENT_MEASURES)].astype(float))
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(segments_pdf.segment_no).transform("mean")
    assert (residuals**2).values.sum() <= 0.25 * (features**2).values.sum()

    model = PipelineModel.load(f"{warehouse}/models/customer_segmentation/v00001")
    centroids = np.array(model.stages[-1].clusterCenters())
    nearest_centroid = (
        ((features.values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 8 and (nearest_centroid == segments_pdf.segment_no).all()


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_share_a_segment(spark, source_of, customers):
    segments_df = customer_segmentation_model(
        spark, source_of(bank_customers=[{}] * customers)
    )
    assert (
        collect_sorted_rows(segments_df.drop("customer_id"))
        == [(0, 0, 0, 0, 0)] * customers
    )


def test_unusual_amounts_are_flagged_relative_to_customer_baseline(spark, source_of):
    baseline_transactions = [
        {
            "account_id": account_id,
            "txn_date": date(2024, 7, 1) + timedelta(days=day),
            "amount": -scale * (10 + day % 5),
        }
        for account_id, scale in ((1, 2), (2, 400))
        for day in range(100)
    ]
    new_transactions = [
        {"account_id": account_id, "amount": -5000} for account_id in (1, 2, 3)
    ]
    source = source_of(
        bank_customers=[{}] * 3,
        bank_accounts=[{"customer_id": customer_id} for customer_id in (1, 2, 3)],
        bank_transactions=baseline_transactions + new_transactions,
    )
    scored_df = unusual_activity_model(spark, source)
    assert scored_df.count() == 203
    candidates_df = scored_df.where(col("is_candidate"))
    assert collect_sorted_rows(
        candidates_df, "customer_id", "unusual_measure", "in_learning_period"
    ) == [(1, "debit_total", False)]
