"""Scorecards for credit decisions, arrears and alert triage.

Each model is trained on historical data, saved, reloaded to score every row, and evaluated on a holdout set.
All use logistic regression because a bank has to be able to explain each score.
"""

import logging
from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    lit,
    ln,
    log1p,
    row_number,
    signum,
    sqrt,
    to_date,
    when,
)

from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import (
    ARREARS_STATUSES,
    HIGHEST_SCORE,
    LENDING_CATEGORIES,
    LOWEST_SCORE,
)
from tallyhouse.storage import next_model_version, new_scratch_path

log = logging.getLogger(__name__)

CATEGORY_HASH_BUCKETS = 512
REGULARISATION = 0.01

DECISIONS_HOLDOUT_START = date(2024, 10, 1)
ALERTS_HOLDOUT_START = date(2024, 11, 1)
CONDUCT_OBSERVATION_END = date(2024, 9, 30)

MODEL_METRICS_SCHEMA = "model string, model_version string, test_rows bigint, test_auc double, baseline_auc double"


def apply_scorecard(
    dataset: DataFrame,
    numeric_features: Mapping[str, Column],
    categorical_column: str,
    baseline_score: Column,
    model_name: str,
    target: str,
    version: str | None,
) -> DataFrame:
    """Score each row, adding the ``probability`` that ``label`` is 1 and the ``model_version`` used.

    If ``version`` is None, a new model is fitted on the 'train' ``split`` and saved under ``models/<model_name>``.
    ``numeric_features`` should be centred near zero, because nulls are imputed as zero and flagged with a
    missing-value indicator. ``categorical_column`` is feature-hashed, so unseen values need no special handling.

    The ROC AUC on the 'test' split is appended to ``<model_name>_quality``, along with that of the existing
    ``baseline_score``. Across runs, that table also tracks model drift.
    """
    spark = dataset.sparkSession
    feature_columns = {}
    for feature_name, value in numeric_features.items():
        feature_columns[f"x_{feature_name}"] = coalesce(value.cast("double"), lit(0.0))
        feature_columns[f"x_{feature_name}_missing"] = value.isNull().cast("double")

    # Materialize the dataset because it is read for training, scoring and each evaluation metric.
    scratch_path = new_scratch_path(spark)
    dataset.write.parquet(scratch_path)
    dataset = spark.read.parquet(scratch_path)

    if version is None:
        # Add one row of null features per label as a prior, so fitting works with a missing class or no training data.
        prior = spark.range(2, numPartitions=1).select(
            col("id").cast("int").alias("label")
        )
        train_set = dataset.where(col("split") == "train").unionByName(
            prior, allowMissingColumns=True
        )
        stages = [
            FeatureHasher(
                inputCols=[categorical_column],
                outputCol="categories",
                numFeatures=CATEGORY_HASH_BUCKETS,
            ),
            VectorAssembler(
                inputCols=[*feature_columns, "categories"], outputCol="features"
            ),
            LogisticRegression(family="binomial", regParam=REGULARISATION, tol=1e-4),
        ]
        version = next_model_version(spark, f"{target}/models/{model_name}")
        Pipeline(stages=stages).fit(train_set.withColumns(feature_columns)).save(
            f"{target}/models/{model_name}/{version}"
        )

    # Round probabilities to remove floating-point noise that depends on the completion order of training tasks.
    model = PipelineModel.load(f"{target}/models/{model_name}/{version}")
    scored = model.transform(dataset.withColumns(feature_columns)).select(
        *dataset.columns,
        F.round(vector_to_array("probability")[1], 6).alias("probability"),
        lit(version).alias("model_version"),
    )

    test_set = scored.where(col("split") == "test").select(
        "label",
        "probability",
        coalesce(baseline_score.cast("double"), lit(float("-inf"))).alias("baseline"),
    )
    test_rows, num_classes = test_set.agg(count("*"), count_distinct("label")).first()
    metrics = {
        "model": model_name,
        "model_version": version,
        "test_rows": test_rows,
        "test_auc": None,
        "baseline_auc": None,
    }
    if num_classes == 2:
        metrics["test_auc"] = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(test_set)
        metrics["baseline_auc"] = BinaryClassificationEvaluator(
            rawPredictionCol="baseline"
        ).evaluate(test_set)
    log.info(
        "%s %s: on %d held-out rows the AUC is %s, against %s for the baseline",
        *metrics.values(),
    )
    report = spark.createDataFrame(
        pa.Table.from_pylist([metrics]), MODEL_METRICS_SCHEMA
    )
    report.write.mode("append").parquet(f"{target}/{model_name}_quality")
    return scored


def credit_decision_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    held_out_from: date = DECISIONS_HOLDOUT_START,
    model_version: str | None = None,
) -> DataFrame:
    """Train on past underwriting decisions and predict each credit application's approval probability."""
    target = target or new_scratch_path(spark)
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )

    score = col("score_value")
    affordability = col("affordability_ratio")
    label = when(col("status") == "approved", 1).when(col("status") == "declined", 0)
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("record_date") < held_out_from, "train")
        .otherwise("test")
    )
    applications = risk_records.where(col("record_type") == "application").select(
        "record_id",
        split.alias("split"),
        label.alias("label"),
        score,
        "requested_amount",
        "term_months",
        "annual_income",
        affordability,
        "employment_status",
    )
    features = {
        "score": when(score.between(LOWEST_SCORE, HIGHEST_SCORE), score - 600),
        "amount": ln((F.abs("requested_amount") + 1) / 15_000),
        "term": ln(col("term_months") / 60),
        "income": ln(col("annual_income") / 30_000),
        "affordability": when(affordability.between(0, 2), affordability - 0.4),
    }
    scored = apply_scorecard(
        applications,
        features,
        "employment_status",
        score,
        "credit_decision",
        target,
        model_version,
    )
    return scored.select(
        "record_id", "split", "label", col("probability").alias("approval_probability")
    )


def build_credit_conduct_features(
    spark: SparkSession, source: str, as_of_date: date
) -> DataFrame:
    """Build point-in-time customer features, excluding data after ``as_of_date`` to prevent target leakage."""
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    extract_date = col("extract_date")
    status = col("status")
    amount = col("amount")
    latest_extract_date = F.max(when(extract_date <= as_of_date, extract_date))
    customers = customers.where(
        extract_date == customers.select(latest_extract_date).scalar()
    )
    accounts = accounts.where(
        extract_date == accounts.select(latest_extract_date).scalar()
    )
    products = reference_data.where(col("ref_type") == "product").select(
        col("ref_id").alias("product_id"), "category"
    )

    account_activity = (
        transactions.where(col("txn_date") <= as_of_date)
        .select("txn_id", "account_id", amount, status)
        .distinct()
        .groupBy("account_id")
        .agg(
            count("*").alias("txn_count"),
            count_if(status == "failed").alias("failed_count"),
            F.sum(
                when((status == "completed") & (amount > 0), amount).otherwise(0)
            ).alias("inflow"),
        )
    )
    customer_totals = (
        accounts.join(products, "product_id", "left")
        .join(account_activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count_if(col("category").isin(*LENDING_CATEGORIES)).alias(
                "lending_accounts"
            ),
            count_if(status.isin(*ARREARS_STATUSES)).alias("accounts_in_arrears"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("failed_count").alias("failed_count"),
            F.sum("inflow").alias("inflow"),
        )
    )
    bureau_scores = (
        risk_records.where(
            (col("record_type") == "credit_score") & (col("record_date") <= as_of_date)
        )
        .where(col("score_value").between(LOWEST_SCORE, HIGHEST_SCORE))
        .groupBy("customer_id")
        .agg(F.max("score_value").alias("bureau_score"))
    )
    return (
        customers.select("customer_id", "customer_type")
        .join(customer_totals, "customer_id", "full")
        .join(bureau_scores, "customer_id", "full")
    )


def credit_score_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    observed_until: date = CONDUCT_OBSERVATION_END,
    model_version: str | None = None,
) -> DataFrame:
    """Train on past account conduct to predict current arrears, and write a 0-999 score for every active customer.

    Higher scores mean lower risk. Borrowers onboarded on a day of the month divisible by three form the holdout set.
    """
    target = target or new_scratch_path(spark)
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    lending_products = reference_data.where(
        (col("ref_type") == "product") & col("category").isin(*LENDING_CATEGORIES)
    )
    labels = (
        accounts.join(lending_products, col("product_id") == col("ref_id"), "left_semi")
        .groupBy("customer_id")
        .agg(bool_or(col("status").isin(*ARREARS_STATUSES)).cast("int").alias("label"))
    )
    is_held_out = dayofmonth("onboarded_date") % 3 == 0
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    dataset = (
        customers.where(col("is_active"))
        .join(labels, "customer_id", "left")
        .select("customer_id", split.alias("split"), "label")
        .join(
            build_credit_conduct_features(spark, source, observed_until),
            "customer_id",
            "left",
        )
    )
    features = {
        "bureau": col("bureau_score") - 600,
        "borrowing": log1p("lending_accounts"),
        "arrears": signum("accounts_in_arrears"),
        # Smooth with a pseudocount of ten successes so one failure does not inflate a low-volume failure rate.
        "failures": sqrt(col("failed_count") / (col("txn_count") + 10)),
        "inflow": ln((col("inflow") + 100) / 5_000),
    }
    bureau_risk = -coalesce("bureau_score", lit(-1))
    scored = apply_scorecard(
        dataset,
        features,
        "customer_type",
        bureau_risk,
        "credit_score",
        target,
        model_version,
    )

    scores = scored.select(
        "customer_id",
        "split",
        "label",
        F.round((1 - col("probability")) * HIGHEST_SCORE).cast("int").alias("score"),
        lit(observed_until).alias("score_date"),
        "model_version",
    )
    scores.write.mode("overwrite").parquet(f"{target}/internal_credit_scores")
    return spark.read.parquet(f"{target}/internal_credit_scores").drop(
        "score_date", "model_version"
    )


def alert_triage_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    held_out_from: date = ALERTS_HOLDOUT_START,
    model_version: str | None = None,
) -> DataFrame:
    """Train on resolved alerts and predict the probability that each alert is a true positive."""
    target = target or new_scratch_path(spark)
    alert_versions = spark.read.schema(schemas.ALERTS_SCHEMA).parquet(
        f"{source}/aml_alerts.parquet"
    )

    risk_score = col("risk_score")
    alert_date = to_date("alert_date")
    label = when(col("status").isin("sar_filed", "closed"), 1).when(
        col("status") == "false_positive", 0
    )
    split = (
        when(label.isNull(), "unlabelled")
        .when(alert_date < held_out_from, "train")
        .otherwise("test")
    )
    recency_window = Window.partitionBy("alert_id").orderBy(desc("updated_at"))
    alerts = (
        alert_versions.withColumn("recency", row_number().over(recency_window))
        .where(col("recency") == 1)
        .select(
            "alert_id",
            split.alias("split"),
            label.alias("label"),
            "alert_type",
            "trigger_amount",
            risk_score,
        )
    )
    features = {
        "risk": when(risk_score.between(0, 100), risk_score - 50),
        "amount": ln((F.abs("trigger_amount") + 1) / 2_000),
    }
    scored = apply_scorecard(
        alerts,
        features,
        "alert_type",
        risk_score,
        "alert_triage",
        target,
        model_version,
    )
    return scored.select(
        "alert_id", "split", "label", col("probability").alias("genuine_probability")
    )
