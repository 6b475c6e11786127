"""Customer compliance jobs.

Covers due diligence, watchlist screening, credit risk, consent and PII masking.
"""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_size,
    avg,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    exists,
    explode,
    floor,
    greatest,
    initcap,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_replace,
    repeat,
    row_number,
    sequence,
    sha2,
    struct,
    substr,
    substring,
    to_json,
    transform,
    translate,
    trim,
    trunc,
    unhex,
    when,
)

from tallyhouse.defaults import BATCH_DATE, REPORT_DATE
from tallyhouse.functions.conventions import score_band
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import (
    HIGHEST_SCORE,
    LOAN_CATEGORIES,
    LOWEST_SCORE,
    MONEY_TYPE,
)
from tallyhouse.storage import new_scratch_path

# Risk levels that require enhanced due diligence (EDD), and the interval in days for each review type.
ENHANCED_REVIEW_RISK_RATINGS = ("high", "very_high")
ENHANCED_REVIEW_DAYS = 180
STANDARD_REVIEW_DAYS = 365

# Points each finding adds to a customer's due-diligence score, and the minimum score for each risk level.
RISK_POINTS = {
    "business_customer": 10,
    "identity_not_verified": 20,
    "rated_high_risk": 40,
    "politically_exposed": 40,
    "adverse_media": 25,
    "foreign_national": 5,
    "high_risk_country": 40,
    "high_risk_residence": 40,
    "uncertain_residence": 10,
    "no_known_address": 10,
    "business_payments": 10,
    "wide_product_range": 5,
    "frozen_account": 15,
    "never_screened": 10,
    "open_sanctions_match": 40,
    "confirmed_sanctions_match": 100,
}
RISK_LEVEL_THRESHOLDS = {"low": 0, "medium": 20, "high": 40, "very_high": 70}
HOME_COUNTRY = "GB"
HIGH_RISK_COUNTRIES = ("IR", "KP", "MM")
MULTI_PRODUCT_THRESHOLD = 4

# Country risk levels in ascending order. Unrated ranks above medium because the actual risk could be high.
COUNTRY_RISK_LEVELS = ["low", "medium", "unrated", "high"]

MIN_MATCH_SCORE = 70

# The types of consent a customer can grant.
CONSENT_TYPES = (
    "email_marketing",
    "sms_marketing",
    "phone_marketing",
    "post_marketing",
    "third_party_sharing",
    "profiling",
    "analytics",
)
CONSENT_CUTOFF = datetime.combine(BATCH_DATE, time.min)

# The marketing segments that have a display name.
SEGMENT_CODES = (
    "mass_market",
    "mass_affluent",
    "high_net_worth",
    "young_professional",
    "student",
    "retired",
    "small_business",
    "growing_business",
)

MASKING_SECRET_CONF_KEY = "spark.tallyhouse.masking.secret"
UNMASKED_SUFFIX_LENGTH = 3
MASKING_POLICY = {
    "customer_id": "keep",
    "full_name": "token",
    "first_name": "token",
    "last_name": "token",
    "email": "token",
    "ni_number": "ending",
    "phone_mobile": "ending",
    "date_of_birth": "year",
    "addresses": "postcode_prefixes",
    "customer_type": "keep",
    "risk_rating": "keep",
}


def review_schedule(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Schedule each active customer's next review, and show who is overdue, never assessed or never screened."""
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )

    recency_window = Window.partitionBy("customer_id").orderBy(
        desc("record_date"), desc("record_id")
    )
    is_enhanced = col("overall_risk").isin(*ENHANCED_REVIEW_RISK_RATINGS)
    due_date = date_add(
        "record_date",
        when(is_enhanced, ENHANCED_REVIEW_DAYS).otherwise(STANDARD_REVIEW_DAYS),
    )
    reviews = (
        risk_records.where(col("record_type") == "assessment")
        .withColumn("recency", row_number().over(recency_window))
        .where(col("recency") == 1)
        .select(
            "customer_id",
            col("record_date").alias("assessment_date"),
            "overall_risk",
            when(is_enhanced, "enhanced_edd")
            .otherwise("standard_cdd")
            .alias("assessment_type"),
            due_date.alias("next_review_date"),
            when(due_date < as_of, "overdue")
            .otherwise("current")
            .alias("review_state"),
        )
    )
    screenings = (
        risk_records.where(col("record_type") == "screening")
        .groupBy("customer_id")
        .agg(F.max("record_date").alias("last_screening_date"))
    )
    return (
        customers.where(col("is_active"))
        .select("customer_id")
        .join(reviews, "customer_id", "left")
        .join(screenings, "customer_id", "left")
        .fillna({"review_state": "never_assessed"})
    )


def customer_residence_risk(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rate each customer with a valid residence on ``as_of`` by their highest-risk country of residence or taxation.

    Unknown countries and those without a recognised risk level are 'unrated'. Ties are broken by the lowest country
    code, and ``valid_to`` is exclusive.
    """
    residences = spark.read.schema(schemas.RESIDENCES_SCHEMA).parquet(
        f"{source}/customer_residences.parquet"
    )
    countries = spark.read.schema(schemas.COUNTRIES_SCHEMA).parquet(
        f"{source}/countries.parquet"
    )

    level = (
        when(col("risk_level").isin(COUNTRY_RISK_LEVELS), col("risk_level"))
        .otherwise("unrated")
        .alias("level")
    )
    code = col("country_code")
    highest_risk = F.min(
        struct(
            -array_position(lit(COUNTRY_RISK_LEVELS), level), code.isNull(), code, level
        )
    )
    return (
        residences.where(
            (col("valid_from") <= as_of)
            & (col("valid_to").isNull() | (col("valid_to") > as_of))
        )
        .select("customer_id", "country_id")
        .distinct()
        .join(countries, "country_id", "left")
        .groupBy("customer_id")
        .agg(
            count("country_id").alias("country_count"),
            highest_risk["level"].alias("residence_risk"),
            highest_risk["country_code"].alias("riskiest_country"),
        )
    )


def customer_risk_assessment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
    points: Mapping[str, int] = RISK_POINTS,
    high_risk_countries: Sequence[str] = HIGH_RISK_COUNTRIES,
) -> DataFrame:
    """Write a risk assessment for every active customer and flag those who need enhanced due diligence.

    Profile, geography, product mix and sanctions screening findings are weighted by ``points``, and the total sets
    the risk level. Each assessment lists its findings so that analysts can explain the score. Only the latest
    screening per watchlist is used, and a confirmed match rates the customer 'unacceptable'. The output is
    partitioned by run date, so assessments for other dates are preserved.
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
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    risk_records = risk_records.where(col("record_date") <= as_of)

    status = col("status")
    recency_window = Window.orderBy(desc("record_date"), desc("record_id"))
    background_checks = (
        risk_records.where(col("record_type") == "assessment")
        .withColumn(
            "recency", row_number().over(recency_window.partitionBy("customer_id"))
        )
        .where(col("recency") == 1)
        .select("customer_id", "pep_status", "adverse_media")
    )
    screenings = (
        risk_records.where(col("record_type") == "screening")
        .withColumn(
            "recency",
            row_number().over(
                recency_window.partitionBy("customer_id", "list_checked")
            ),
        )
        .where(col("recency") == 1)
        .groupBy("customer_id")
        .agg(
            count_if(status == "potential_match").alias("open_matches"),
            count_if(status == "confirmed_match").alias("confirmed_matches"),
        )
    )
    holdings = (
        accounts.where(status != "closed")
        .join(
            ref_data.where(col("ref_type") == "product"),
            col("product_id") == col("ref_id"),
            "left",
        )
        .groupBy("customer_id")
        .agg(
            collect_set("category").alias("categories"),
            bool_or(status == "frozen").alias("is_frozen"),
        )
    )

    rating = col("risk_rating")
    nationality = col("nationality")
    postcodes = array_compact(coalesce("addresses.postcode", array()))
    is_sanctioned = (col("confirmed_matches") > 0) | (rating == "sanctioned")
    risk_factors = {
        "profile_score": {
            "business_customer": col("customer_type") == "business",
            "identity_not_verified": ~col("kyc_status").isin(
                "verified", "enhanced_due_diligence"
            ),
            "rated_high_risk": rating == "high",
            "politically_exposed": col("pep_status") | (rating == "pep"),
            "adverse_media": col("adverse_media"),
        },
        "geography_score": {
            "foreign_national": nationality != HOME_COUNTRY,
            "high_risk_country": nationality.isin(*high_risk_countries),
            "high_risk_residence": col("residence_risk") == "high",
            "uncertain_residence": col("residence_risk").isin("medium", "unrated"),
            "no_known_address": ~exists(
                postcodes, lambda postcode: trim(postcode) != ""
            ),
        },
        "product_score": {
            "business_payments": array_contains("categories", "business_current"),
            "wide_product_range": array_size("categories") >= MULTI_PRODUCT_THRESHOLD,
            "frozen_account": col("is_frozen"),
        },
        "screening_score": {
            "never_screened": col("open_matches").isNull(),
            "open_sanctions_match": col("open_matches") > 0,
            "confirmed_sanctions_match": is_sanctioned,
        },
    }
    points = {**RISK_POINTS, **points}
    scores = {
        factor: sum(
            when(condition, points[name]).otherwise(0)
            for name, condition in rules.items()
        )
        for factor, rules in risk_factors.items()
    }
    findings = [
        when(condition, name)
        for rules in risk_factors.values()
        for name, condition in rules.items()
    ]
    levels = [
        when(col("risk_score") >= cutoff, level)
        for level, cutoff in reversed(RISK_LEVEL_THRESHOLDS.items())
    ]
    needs_edd = col("overall_risk").isin(*ENHANCED_REVIEW_RISK_RATINGS, "unacceptable")
    review_days = when(needs_edd, ENHANCED_REVIEW_DAYS).otherwise(STANDARD_REVIEW_DAYS)
    assessments = (
        customers.where(col("is_active"))
        .join(background_checks, "customer_id", "left")
        .join(screenings, "customer_id", "left")
        .join(holdings, "customer_id", "left")
        .join(customer_residence_risk(spark, source, as_of), "customer_id", "left")
        .withColumns(scores)
        .withColumn("risk_score", sum(map(col, scores)))
        .withColumn(
            "overall_risk",
            coalesce(when(is_sanctioned, "unacceptable"), *levels, lit("low")),
        )
        .select(
            "customer_id",
            lit(as_of).alias("assessment_date"),
            *scores,
            "risk_score",
            "overall_risk",
            array_compact(array(*findings)).alias("findings"),
            needs_edd.alias("needs_edd"),
            date_add(lit(as_of), review_days).alias("next_review_date"),
        )
    )
    assessments.write.mode("overwrite").parquet(
        f"{target}/customer_risk_assessments/run_date={as_of}"
    )
    return spark.read.parquet(f"{target}/customer_risk_assessments/run_date={as_of}")


def fuzzy_match_names(
    names: DataFrame, watchlist: DataFrame, min_score: int
) -> DataFrame:
    """Fuzzy join two single-column DataFrames, returning (``name``, ``listed``) pairs scoring at least ``min_score``.

    ``match_score`` is 100 x (1 - ``edit_distance`` / the longer length). Empty strings never match.

    If a name is split into k + 1 segments, k edits leave at least one segment unchanged and near its original
    position (Li et al., "Pass-Join", 2011). Candidates therefore come from an equi-join on segments, with no false
    negatives. ``watchlist`` is exploded far more than ``names``, so it should be the smaller side.
    """
    if not 50 < min_score <= 100:
        raise ValueError("min_score must be above 50 and at most 100")
    spark = names.sparkSession
    scratch_dir = new_scratch_path(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tolerance = 100 - min_score
    name_length = col("name_length")
    listed_length = col("listed_length")
    edits = col("edits")
    segment_idx = col("piece_no")
    block_keys = ["name_length", "edits"]

    # The blocking key is (name length, allowed edits). Allowed edits also depend on the watchlist entry's length.
    min_edits = floor(name_length * tolerance / 100)
    max_edits = floor(name_length * tolerance / min_score)
    names = (
        names.toDF("name")
        .withColumn("name_length", length("name").cast("bigint"))
        .where(name_length > 0)
    )
    name_blocks = (
        names.select(name_length)
        .distinct()
        .withColumn("edits", explode(sequence(min_edits, max_edits)))
    )
    min_length = ceil(listed_length * min_score / 100)
    max_length = floor(listed_length * 100 / min_score)
    watchlist = (
        watchlist.toDF("listed")
        .withColumn("listed_length", length("listed"))
        .where(listed_length > 0)
    )
    watchlist_blocks = (
        watchlist.select(listed_length)
        .distinct()
        .withColumn("name_length", explode(sequence(min_length, max_length)))
        .withColumn(
            "edits", floor(greatest(listed_length, name_length) * tolerance / 100)
        )
    )
    # Segment count grows quadratically with string length, so only blocks present on both sides are segmented.
    # Blocks are derived from lengths alone: a long string has thousands of them and must not be copied for each.
    watchlist_blocks.join(name_blocks, block_keys, "left_semi").write.parquet(
        f"{scratch_dir}/cases"
    )
    shared_blocks = spark.read.parquet(f"{scratch_dir}/cases")
    start = floor(segment_idx * name_length / (edits + 1))
    end = floor((segment_idx + 1) * name_length / (edits + 1))
    segment_bounds = (
        shared_blocks.select(block_keys)
        .distinct()
        .withColumn("piece_no", explode(sequence(lit(0), edits)))
        .withColumns(
            {"start": (start + 1).cast("int"), "size": (end - start).cast("int")}
        )
    )
    name_segments = (
        names.distinct()
        .repartition(num_partitions, "name")
        .join(segment_bounds, "name_length")
        .select(
            "name",
            *block_keys,
            segment_idx,
            substring("name", col("start"), col("size")).alias("piece"),
        )
    )

    # Bound the shifts: at least one unchanged segment has no more edits than segments on each side of it.
    length_diff = listed_length - name_length
    segments_after = edits - segment_idx
    shifts = sequence(
        greatest(-segment_idx, length_diff - segments_after),
        least(segment_idx, length_diff + segments_after),
    )
    shifted_start = col("start") + col("shift").cast("int")
    watchlist_segments = (
        watchlist.distinct()
        .repartition(num_partitions, "listed")
        .join(shared_blocks, "listed_length")
        .join(segment_bounds, block_keys)
        .withColumn("shift", explode(shifts))
        .select(
            "listed",
            *block_keys,
            segment_idx,
            substring("listed", shifted_start, col("size")).alias("piece"),
        )
    )
    # Materialize the segments so that Spark knows their size and can broadcast them if the watchlists are small.
    watchlist_segments.write.parquet(f"{scratch_dir}/pieces")
    distance = call_function(
        "levenshtein", col("name"), col("listed"), edits.cast("int")
    )
    longer_length = greatest(length("name"), length("listed"))
    return (
        name_segments.join(
            spark.read.parquet(f"{scratch_dir}/pieces"),
            [*block_keys, "piece_no", "piece"],
        )
        .select("name", "listed", distance.alias("edit_distance"))
        .where(col("edit_distance") >= 0)
        .distinct()
        .withColumn("match_score", 100 * (1 - col("edit_distance") / longer_length))
    )


def sanctions_name_screening(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_score: int = MIN_MATCH_SCORE,
) -> DataFrame:
    """Screen all active customers against the watchlists using fuzzy name matching, and return the matches.

    Writes to ``sanctions_screening`` one 'potential_match' row per customer and matching entry, or one 'clear' row
    for a customer with no match. Names are lowercased and spaces are normalised before comparison. Accents and
    punctuation are preserved and count towards the edit distance.
    """
    target = target or new_scratch_path(spark)
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    names = customers.where(col("is_active")).select(
        "customer_id", trim(regexp_replace(lower("full_name"), " +", " ")).alias("name")
    )
    watchlist = ref_data.where(
        (col("ref_type") == "watchlist") & col("is_active")
    ).select(
        col("code").alias("watchlist_code"),
        col("category").alias("list_checked"),
        trim(regexp_replace(lower("name"), " +", " ")).alias("listed"),
    )
    matches = fuzzy_match_names(
        names.select("name"), watchlist.select("listed"), min_score
    ).join(watchlist, "listed")
    results = names.join(matches, "name", "left").select(
        "customer_id",
        "watchlist_code",
        "list_checked",
        "edit_distance",
        "match_score",
        when(col("watchlist_code").isNull(), "clear")
        .otherwise("potential_match")
        .alias("status"),
    )
    results.write.mode("overwrite").parquet(f"{target}/sanctions_screening")
    return (
        spark.read.parquet(f"{target}/sanctions_screening")
        .where(col("status") != "clear")
        .drop("status")
    )


def credit_score_bands(spark: SparkSession, source: str) -> DataFrame:
    """Assign each credit score a band and customer-facing reason codes. Out-of-range scores get neither."""
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )

    score = col("score_value")
    factors = (
        when(
            score.between(0, 499),
            lit(["missed_payments", "high_utilisation", "short_credit_history"]),
        )
        .when(
            score.between(500, 699), lit(["moderate_utilisation", "limited_credit_mix"])
        )
        .when(
            score.between(700, 999),
            lit(["low_utilisation", "long_credit_history", "diverse_credit_mix"]),
        )
    )
    return risk_records.where(col("record_type") == "credit_score").select(
        "record_id",
        "customer_id",
        col("record_date").alias("score_date"),
        score,
        score_band(score).alias("score_band"),
        factors.alias("factors"),
        to_json(factors).alias("factors_json"),
    )


def high_risk_exposure(
    spark: SparkSession,
    source: str,
    as_of: date = REPORT_DATE,
    risk_rating: str = "high",
) -> DataFrame:
    """Count customers with the given risk rating and sum their outstanding loans. Credit balances are not netted."""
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
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    # Few accounts match. Materialize them so that Spark knows their size and can filter out other accounts'
    # transactions before the deduplication shuffle.
    loans_path = new_scratch_path(spark)
    rated_customers = customers.where(col("risk_rating") == risk_rating).select(
        "customer_id"
    )
    loan_products = ref_data.where(
        (col("ref_type") == "product") & col("category").isin(*LOAN_CATEGORIES)
    )
    (
        accounts.join(loan_products, col("product_id") == col("ref_id"), "left_semi")
        .join(rated_customers, "customer_id", "left_semi")
        .select("account_id", "customer_id", "opening_balance")
        .write.parquet(loans_path)
    )
    loans = spark.read.parquet(loans_path)
    net_movements = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where((col("status") == "completed") & (col("txn_date") <= as_of))
        .join(loans, "account_id", "left_semi")
        .select("txn_id", "account_id", "amount")
        .distinct()
        .groupBy("account_id")
        .agg(F.sum("amount").alias("moved"))
    )

    balance = col("opening_balance") + coalesce("moved", lit(0))
    exposures = (
        loans.join(net_movements, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("loans"),
            F.sum(when(balance < 0, -balance)).cast(MONEY_TYPE).alias("debt"),
        )
    )
    return (
        rated_customers.join(exposures, "customer_id", "left")
        .agg(
            count("*").alias("high_risk_customers"),
            count("loans").alias("borrowers"),
            F.sum("loans").alias("loan_accounts"),
            F.sum("debt").cast(MONEY_TYPE).alias("total_outstanding"),
        )
        .fillna(0)
    )


def complaint_and_alert_score(spark: SparkSession, source: str) -> DataFrame:
    """List the customers with both a complaint and an AML alert, along with the cohort's average credit score."""
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )
    complaints = (
        spark.read.schema(schemas.CRM_SCHEMA)
        .parquet(f"{source}/crm_records.parquet")
        .where(col("record_type") == "complaint")
        .groupBy("customer_id")
        .agg(count_distinct("record_id").alias("complaint_count"))
    )
    alerts = (
        spark.read.schema(schemas.ALERTS_SCHEMA)
        .parquet(f"{source}/aml_alerts.parquet")
        .groupBy("alert_id")
        .agg(max_by("customer_id", "updated_at").alias("customer_id"))
        .groupBy("customer_id")
        .agg(count("*").alias("alert_count"))
    )
    score = col("score_value")
    recency_window = Window.partitionBy("customer_id").orderBy(
        desc("record_date"), desc("record_id")
    )
    scores = (
        spark.read.schema(schemas.RISK_SCHEMA)
        .parquet(f"{source}/risk_records.parquet")
        .where((col("record_type") == "credit_score") & col("is_current"))
        .withColumn("recency", row_number().over(recency_window))
        .where((col("recency") == 1) & score.between(LOWEST_SCORE, HIGHEST_SCORE))
        .select("customer_id", score.alias("credit_score"))
    )

    cohort = (
        customers.select("customer_id")
        .join(complaints, "customer_id")
        .join(alerts, "customer_id")
        .join(scores, "customer_id", "left")
    )
    return cohort.withColumn(
        "group_avg_score", cohort.select(avg("credit_score")).scalar()
    )


def consent_state(
    spark: SparkSession, source: str, cutoff: datetime = CONSENT_CUTOFF
) -> DataFrame:
    """Return each customer's consent status at the cut-off, with one boolean column per consent type.

    Only the latest record per consent type is used, so a superseded grant is never reinstated. A consent type
    with no record defaults to false.
    """
    crm = spark.read.schema(schemas.CRM_SCHEMA).parquet(f"{source}/crm_records.parquet")

    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    recency_window = Window.partitionBy("customer_id", "consent_type").orderBy(
        desc("record_ts"), desc("record_id")
    )
    is_granted = col("is_consented") & (
        col("withdrawal_date").isNull() | (col("withdrawal_date") > cutoff_ts)
    )
    return (
        crm.where((col("record_type") == "consent") & (col("record_ts") < cutoff_ts))
        .withColumn("recency", row_number().over(recency_window))
        .where(col("recency") == 1)
        .groupBy("customer_id")
        .agg(
            *(
                (count_if(is_granted & (col("consent_type") == name)) > 0).alias(name)
                for name in CONSENT_TYPES
            )
        )
    )


def segment_assign(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the marketing segment of every active customer who has one. Unknown codes use the code as the name."""
    target = target or new_scratch_path(spark)
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )

    code = col("customer_segment")
    segments = customers.where(col("is_active") & (code != "")).select(
        "customer_id",
        code.alias("segment_code"),
        when(code.isin(*SEGMENT_CODES), initcap(translate(code, "_", " ")))
        .otherwise(code)
        .alias("segment_name"),
        col("extract_date").alias("assigned_date"),
        lit(True).alias("is_current"),
    )
    segments.write.mode("overwrite").parquet(f"{target}/customer_segments")
    return spark.read.parquet(f"{target}/customer_segments")


def hmac_sha256(message: Column, secret: bytes) -> Column:
    """Return the HMAC-SHA-256 (RFC 2104) of the message's UTF-8 bytes as a 64-character hex string."""
    block_size = hashlib.sha256().block_size
    key = (
        hashlib.sha256(secret).digest() if len(secret) > block_size else secret
    ).ljust(block_size, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_pad, message.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)


def mask_pii(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Mapping[str, str] = MASKING_POLICY,
    secret: str | None = None,
) -> DataFrame:
    """Write a copy of the latest customer snapshot with PII masked, for use by analysts.

    ``policy`` maps each column to publish to a masking method. keep: leave unchanged. token: replace with an HMAC,
    so that equal values still join. ending: replace all but the last three characters with asterisks. year: truncate
    the date to 1 January. postcode_prefixes: keep the first two characters of each postcode in an address array.

    A ``secret`` is required, either as an argument or through the spark.tallyhouse.masking.secret config.
    Values derived from the secret appear in the query plan, so treat Spark event logs as equally sensitive.
    """
    target = target or new_scratch_path(spark)
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )

    secret = secret or spark.conf.get(MASKING_SECRET_CONF_KEY, "")
    if not secret:
        raise ValueError(
            f"tokens need a secret; pass one or set {MASKING_SECRET_CONF_KEY}"
        )

    columns = []
    for name, method in policy.items():
        if method == "keep":
            columns.append(col(name))
        elif method == "token":
            columns.append(
                hmac_sha256(col(name).cast("string"), secret.encode()).alias(name)
            )
        elif method == "ending":
            mask_len = length(name) - when(
                length(name) > UNMASKED_SUFFIX_LENGTH, UNMASKED_SUFFIX_LENGTH
            ).otherwise(0)
            columns.append(
                concat(repeat(lit("*"), mask_len), substr(name, mask_len + 1)).alias(
                    name
                )
            )
        elif method == "year":
            columns.append(trunc(name, "year").alias(name))
        elif method == "postcode_prefixes":
            postcodes = array_compact(coalesce(col(name)["postcode"], array()))
            columns.append(
                transform(postcodes, lambda postcode: postcode.substr(1, 2)).alias(
                    "postcode_prefixes"
                )
            )
        else:
            raise ValueError(f"unknown masking method {method!r} for {name}")
    customers.select(columns).write.mode("overwrite").parquet(
        f"{target}/customers_masked"
    )
    return spark.read.parquet(f"{target}/customers_masked")
