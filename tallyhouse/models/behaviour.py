"""Customer behaviour models: behavioural segmentation and anomaly detection on daily account activity.

Both log-transform their features so that a few very large customers or amounts do not dominate the results.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import next_model_version, new_scratch_path

SEGMENT_MEASURES = ("account_count", "txn_count", "credit_total", "debit_total")
SEGMENT_COUNT = 8
# K-means can converge to a poor local optimum, so keep the best of this many initialisations.
NUM_INITIALISATIONS = 3

ACTIVITY_MEASURES = ("txn_count", "credit_total", "debit_total")
TRAINING_END_DATE = date(2024, 10, 31)
ANOMALY_SCORE_THRESHOLD = 3.5
# The peer-group prior has the same weight as this many days of the customer's own history.
PEER_PRIOR_DAYS = 5
MIN_SPREAD = 0.25


def customer_segmentation_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    segments: int = SEGMENT_COUNT,
) -> DataFrame:
    """Cluster active customers with k-means and write their segment assignments.

    The saved model includes the scaler and the cluster centres. If all customers have identical features,
    training is skipped and all are assigned to segment 0.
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
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "amount")
        .distinct()
    )

    amount = col("amount")
    account_totals = transactions.groupBy("account_id").agg(
        count("*").alias("txn_count"),
        F.sum(when(amount > 0, amount)).alias("credits"),
        F.sum(when(amount < 0, -amount)).alias("debits"),
    )
    customer_totals = (
        accounts.join(account_totals, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("credits").cast(MONEY_TYPE).alias("credit_total"),
            F.sum("debits").cast(MONEY_TYPE).alias("debit_total"),
        )
    )
    # Materialize the customer features because training reads them many times.
    scratch_path = new_scratch_path(spark)
    active_customers = customers.where(col("is_active")).select("customer_id")
    active_customers.join(customer_totals, "customer_id", "left").fillna(
        0
    ).write.parquet(scratch_path)
    features = spark.read.parquet(scratch_path)

    log_columns = {f"log_{name}": log1p(name) for name in SEGMENT_MEASURES}
    log_features = features.withColumns(log_columns)
    if any(
        features.agg(*(F.min(name) < F.max(name) for name in SEGMENT_MEASURES)).first()
    ):
        assembler = VectorAssembler(inputCols=list(log_columns), outputCol="point")
        scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
        preprocessor = Pipeline(stages=[assembler, scaler]).fit(log_features)
        scaled_features = preprocessor.transform(log_features)
        estimators = [
            KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment_no")
            for seed in range(NUM_INITIALISATIONS)
        ]
        with ThreadPoolExecutor(NUM_INITIALISATIONS) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(kmeans.fit), scaled_features
                )
                for kmeans in estimators
            ]
        best_model = min(
            (future.result() for future in futures),
            key=lambda candidate: candidate.summary.trainingCost,
        )

        model = PipelineModel([*preprocessor.stages, best_model])
        version = next_model_version(spark, f"{target}/models/customer_segmentation")
        model.save(f"{target}/models/customer_segmentation/{version}")
        predictions = model.transform(log_features)
    else:
        predictions = log_features.withColumn("segment_no", lit(0))
        version = "untrained"

    assignments = predictions.select(
        *features.columns, "segment_no", lit(version).alias("model_version")
    )
    assignments.write.mode("overwrite").parquet(f"{target}/behavioural_segments")
    return spark.read.parquet(f"{target}/behavioural_segments").drop("model_version")


def fit_customer_baselines(
    daily_features: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate each customer's ``<measure>_mean`` and ``<measure>_spread`` from daily ``<measure>_level`` values.

    Both estimates are shrunk towards the peer group (customers of the same type), more strongly for shorter
    histories. New customers therefore use the peer baseline, and a few identical days do not make every later day
    an outlier. Peer statistics weight customers equally so that one very active customer cannot dominate them.
    """
    customer_aggs = []
    peer_aggs = []
    baseline_columns = []
    for name in ACTIVITY_MEASURES:
        log_value = col(f"{name}_level")
        observed_days = col(f"{name}_days")
        own_mean = col(f"{name}_own_mean")
        own_variance = col(f"{name}_own_variance")
        peer_mean = col(f"{name}_peer_mean")
        peer_variance = col(f"{name}_peer_variance")
        customer_aggs += [
            count(log_value).alias(f"{name}_days"),
            avg(log_value).alias(f"{name}_own_mean"),
            var_pop(log_value).alias(f"{name}_own_variance"),
        ]
        peer_aggs += [
            avg(own_mean).alias(f"{name}_peer_mean"),
            (avg(own_variance) + var_pop(own_mean)).alias(f"{name}_peer_variance"),
        ]
        own_weight = observed_days / (observed_days + PEER_PRIOR_DAYS)
        mean = coalesce(own_weight * own_mean + (1 - own_weight) * peer_mean, peer_mean)
        variance = coalesce(
            own_weight * own_variance + (1 - own_weight) * peer_variance, peer_variance
        )
        baseline_columns += [
            mean.alias(f"{name}_mean"),
            greatest(sqrt(variance), lit(MIN_SPREAD)).alias(f"{name}_spread"),
        ]

    customer_stats = daily_features.groupBy("customer_id").agg(*customer_aggs)
    profiles = customers.select("customer_id", "customer_type").join(
        customer_stats, "customer_id", "left"
    )
    peer_stats = profiles.groupBy("customer_type").agg(*peer_aggs)
    # peer_stats is already partitioned by customer type. Force a new shuffle so Spark can split skewed join keys.
    return profiles.join(peer_stats.hint("rebalance"), "customer_type").select(
        "customer_id", *baseline_columns
    )


def unusual_activity_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    learn_until: date = TRAINING_END_DATE,
    alert_score: float = ANOMALY_SCORE_THRESHOLD,
) -> DataFrame:
    """Write each current customer's baseline to ``activity_norms`` and score all their active days against it.

    A day's ``anomaly_score`` is the highest z-score across the activity measures, floored at zero.
    Days scoring at least ``alert_score`` are flagged as candidates for an unusual-activity alert.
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
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )

    amount = col("amount")
    daily_activity = (
        transactions.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id", col("txn_date").alias("activity_date"))
        .agg(
            count("*").alias("txn_count"),
            F.sum(when(amount > 0, amount).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("credit_total"),
            F.sum(when(amount < 0, -amount).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("debit_total"),
        )
    )
    daily_activity.write.mode("overwrite").parquet(f"{target}/daily_activity")

    # Treat zero as missing: a day without credits says nothing about the typical credit amount.
    log_columns = {
        f"{name}_level": when(col(name) > 0, log1p(name)) for name in ACTIVITY_MEASURES
    }
    daily_features = spark.read.parquet(f"{target}/daily_activity").withColumns(
        log_columns
    )
    is_training = col("activity_date") <= learn_until
    fit_customer_baselines(daily_features.where(is_training), customers).write.mode(
        "overwrite"
    ).parquet(f"{target}/activity_norms")

    z_scores = [
        struct(
            (
                (col(f"{name}_level") - col(f"{name}_mean")) / col(f"{name}_spread")
            ).alias("score"),
            lit(name).alias("measure"),
        )
        for name in ACTIVITY_MEASURES
    ]
    score = F.round(greatest("departure.score", lit(0.0)), 6)
    return (
        daily_features.join(
            spark.read.parquet(f"{target}/activity_norms"), "customer_id"
        )
        .withColumn("departure", greatest(*z_scores))
        .select(
            *daily_activity.columns,
            score.alias("anomaly_score"),
            when(score > 0, col("departure.measure")).alias("unusual_measure"),
            (score >= alert_score).alias("is_candidate"),
            is_training.alias("in_learning_period"),
        )
    )
