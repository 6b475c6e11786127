"""Pass/fail data quality checks: source and warehouse assertions, referential integrity, volumes and row constraints.

Each job takes its checks as a parameter, so source tables are looked up by name. Every check is aggregated to
a single row on the cluster. Results are partitioned by run date, and a same-day rerun overwrites the partition.
"""

import logging
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from tallyhouse.defaults import BALANCE_TOLERANCE, RUN_TIME
from tallyhouse.finance.regulatory import MINIMUM_COVERAGE
from tallyhouse.sources import schemas
from tallyhouse.storage import new_scratch_path

log = logging.getLogger(__name__)

# Maps each source table to (feed, record type). The record type is set only for multi-table feeds.
SOURCE_TABLES = {
    "customers": ("bank_customers", None),
    "accounts": ("bank_accounts", None),
    "transactions": ("bank_transactions", None),
    "ledger_lines": ("gl_entries", None),
    "alerts": ("aml_alerts", None),
    "contacts": ("crm_records", "contact"),
    "interactions": ("crm_records", "interaction"),
    "complaints": ("crm_records", "complaint"),
    "consents": ("crm_records", "consent"),
    "credit_scores": ("risk_records", "credit_score"),
    "risk_assessments": ("risk_records", "assessment"),
    "screenings": ("risk_records", "screening"),
    "credit_applications": ("risk_records", "application"),
    "aml_cases": ("risk_records", "aml_case"),
    "payment_instructions": ("payments", "instruction"),
    "payment_receipts": ("payments", "receipt"),
    "liquidity_pool": ("treasury_records", "liquidity"),
    "interbank_deals": ("treasury_records", "interbank"),
    "regulatory_filings": ("treasury_records", "filing"),
    "products": ("reference_data", "product"),
    "chart_of_accounts": ("reference_data", "gl_account"),
    "cost_centres": ("reference_data", "cost_centre"),
    "payment_schemes": ("reference_data", "scheme"),
    "branches": ("reference_data", "branch"),
}

SORT_CODE_PATTERN = r"\A[0-9]{6}\z"
MAX_AGE_HOURS = 24


class Assertion(NamedTuple):
    """Asserts that ``measure``, an aggregate over the ``subject`` dataset, does not exceed ``threshold``."""

    number: int
    description: str
    subject: str
    measure: Column
    threshold: float = 0
    severity: str | None = None


class Rule(NamedTuple):
    """A row-level constraint on a source table. ``value`` is reported when ``holds`` is false; a null result passes."""

    name: str
    table: str
    value: Column
    holds: Column


class Relationship(NamedTuple):
    """A foreign key relationship: every ``child`` value must exist in ``parent``. Both are given as table.column.

    ``expected_orphans`` tolerates a known defect as long as the orphan count matches exactly.
    """

    child: str
    parent: str
    expected_orphans: int = 0


class VolumeBound(NamedTuple):
    """A table's minimum and maximum row count: per ``BASE_CUSTOMER_COUNT`` customers if scaled, otherwise absolute."""

    table: str
    least: int
    most: int
    is_scaled: bool = True


class AcceptedValues(NamedTuple):
    """The allowed values of a column for one record type, optionally restricted to rows with the given ``status``."""

    feed: str
    record_type: str
    column: str
    allowed: Sequence[str]
    status: str | None = None


RELATIONSHIPS = {
    "accounts_customers": Relationship("accounts.customer_id", "customers.customer_id"),
    "contacts_customers": Relationship("contacts.customer_id", "customers.customer_id"),
    "scores_customers": Relationship(
        "credit_scores.customer_id", "customers.customer_id"
    ),
    "alerts_customers": Relationship("alerts.customer_id", "customers.customer_id"),
    "transactions_accounts": Relationship(
        "transactions.account_id", "accounts.account_id"
    ),
    "interactions_contacts": Relationship(
        "interactions.contact_id", "contacts.record_id"
    ),
    "accounts_products": Relationship("accounts.product_id", "products.ref_id"),
    "payments_schemes": Relationship("payments.scheme_id", "payment_schemes.ref_id"),
    "ledger_chart": Relationship("ledger_lines.account_code", "chart_of_accounts.code"),
    "ledger_cost_centres": Relationship(
        "ledger_lines.cost_centre_code", "cost_centres.code"
    ),
}

BASE_CUSTOMER_COUNT = 50_000
VOLUME_BOUNDS = {
    "accounts": VolumeBound("accounts", 75_000, 95_000),
    "transactions": VolumeBound("transactions", 2_500_000, 3_500_000),
    "gl_entries": VolumeBound("ledger_lines", 500_000, 1_500_000),
    "aml_alerts": VolumeBound("alerts", 3_000, 7_000),
    "contact": VolumeBound("contacts", 49_000, 51_000),
    "interaction": VolumeBound("interactions", 150_000, 250_000),
    "complaint": VolumeBound("complaints", 1_500, 3_000),
    "consent": VolumeBound("consents", 200_000, 400_000),
    "credit_score": VolumeBound("credit_scores", 49_000, 51_000),
    "assessment": VolumeBound("risk_assessments", 49_000, 51_000),
    "screening": VolumeBound("screenings", 49_000, 51_000),
    "application": VolumeBound("credit_applications", 10_000, 20_000),
    "aml_case": VolumeBound("aml_cases", 30, 800),
    "instruction": VolumeBound("payment_instructions", 200_000, 700_000),
    "receipt": VolumeBound("payment_receipts", 200_000, 700_000),
}
WAREHOUSE_BOUNDS = (
    VolumeBound("stg_customers", 49_000, 51_000),
    VolumeBound("stg_accounts", 75_000, 95_000),
    VolumeBound("stg_transactions", 2_500_000, 3_500_000),
    VolumeBound("dim_date", 2_000, 3_000, is_scaled=False),
    VolumeBound("dim_product", 20, 25, is_scaled=False),
    VolumeBound("dim_customer", 49_000, 51_000),
    VolumeBound("dim_account", 75_000, 95_000),
    VolumeBound("fact_transactions", 2_000_000, 3_500_000),
    VolumeBound("fact_gl_entries", 500_000, 1_500_000),
    VolumeBound("rpt_customer_360", 49_000, 51_000),
    VolumeBound("rpt_daily_pnl", 100, 50_000, is_scaled=False),
    VolumeBound("rpt_aml_summary", 3, 12, is_scaled=False),
    VolumeBound("rpt_liquidity_coverage", 3, 12, is_scaled=False),
    VolumeBound("rpt_regulatory_capital", 3, 12, is_scaled=False),
)

ACCEPTED_VALUES = (
    AcceptedValues("payments", "instruction", "payment_type", schemas.PAYMENT_TYPES),
    AcceptedValues("payments", "instruction", "status", schemas.INSTRUCTION_STATUSES),
    AcceptedValues(
        "payments",
        "instruction",
        "failure_reason",
        schemas.FAILURE_REASONS,
        status="rejected",
    ),
    AcceptedValues("payments", "receipt", "status", schemas.RECEIPT_STATUSES),
    AcceptedValues(
        "crm_records", "interaction", "channel", schemas.INTERACTION_CHANNELS
    ),
    AcceptedValues(
        "crm_records", "interaction", "category", schemas.INTERACTION_CATEGORIES
    ),
    AcceptedValues(
        "crm_records", "complaint", "severity", schemas.COMPLAINT_SEVERITIES
    ),
    AcceptedValues("crm_records", "complaint", "status", schemas.COMPLAINT_STATUSES),
    AcceptedValues("risk_records", "aml_case", "status", schemas.CASE_STATUSES),
    AcceptedValues("risk_records", "screening", "status", schemas.SCREENING_STATUSES),
    AcceptedValues(
        "risk_records", "application", "status", schemas.APPLICATION_STATUSES
    ),
    AcceptedValues(
        "risk_records", "assessment", "overall_risk", schemas.ASSESSMENT_RISK_LEVELS
    ),
)


def current_records(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Return the current state of a source table, one row per record. A feed name returns the raw feed.

    Old extracts, duplicates and superseded versions are removed without preventing column pruning.
    """
    feed, record_type = SOURCE_TABLES.get(name, (name, None))
    df = spark.read.schema(schemas.FEED_SCHEMAS[feed]).parquet(
        f"{source}/{feed}.parquet"
    )
    if name == feed:
        return df
    if record_type:
        df = df.where(
            col("ref_type" if feed == "reference_data" else "record_type")
            == record_type
        )
    if feed in ("bank_customers", "bank_accounts"):
        return df.where(
            col("extract_date") == df.select(F.max("extract_date")).scalar()
        )
    if feed in schemas.FEEDS_WITH_DUPLICATES:
        return df.dropDuplicates(df.columns[:1])
    if feed == "aml_alerts":
        recency_rank = row_number().over(
            Window.partitionBy("alert_id").orderBy(desc("updated_at"))
        )
        return (
            df.withColumn("recency", recency_rank)
            .where(col("recency") == 1)
            .drop("recency")
        )
    return df


def run_checks_concurrently(
    spark: SparkSession,
    checks: Iterable[Hashable],
    build_query: Callable[..., DataFrame],
) -> dict:
    """Run the checks concurrently and map each one to the single row produced by ``build_query``.

    A check that raises a Spark error is logged and omitted, so the remaining results are still reported.
    """

    def run_check(check: Hashable) -> Row | None:
        try:
            return build_query(check).first()
        except (PySparkException, Py4JJavaError) as error:
            log.error("could not measure %s: %s", check, error)
            return None

    with ThreadPoolExecutor(8) as pool:
        futures = {
            check: pool.submit(inheritable_thread_target(spark)(run_check), check)
            for check in checks
        }
    return {
        check: future.result()
        for check, future in futures.items()
        if future.result() is not None
    }


def orphan_counts(
    child_df: DataFrame, parent_df: DataFrame, once_per_key: bool = False
) -> DataFrame:
    """Return one row of ``rows_checked``, ``orphan_rows`` and ``missing_keys``. Each input is a single key column.

    The inputs are unioned and aggregated together, so a task holds each key once regardless of its child row count.
    With ``once_per_key``, child rows that share a key are counted once.
    """
    is_parent = col("is_parent")
    is_orphan = ~col("is_known")
    child_count = (
        F.max((~is_parent).cast("bigint")) if once_per_key else count_if(~is_parent)
    )
    return (
        child_df.toDF("key")
        .withColumn("is_parent", lit(False))
        .union(
            parent_df.toDF("key")
            .where(col("key").isNotNull())
            .withColumn("is_parent", lit(True))
        )
        .groupBy("key")
        .agg(child_count.alias("count"), bool_or(is_parent).alias("is_known"))
        .agg(
            F.sum("count").alias("rows_checked"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_keys"),
        )
        .fillna(0)
    )


def build_nightly_assertions(run_time: datetime) -> list[Assertion]:
    """Build the default assertions for the source feeds."""
    age = lit(run_time.isoformat()).cast("timestamp_ntz") - F.max("ingested_at")
    age_hours = age.cast("decimal(18,6)").cast("double") / 3600
    null_account_ids = count_if(col("account_id").isNull())
    invalid_sort_codes = count_if(~col("sort_code").rlike(SORT_CODE_PATTERN))
    null_postcodes = count_if(col("postcode").isNull())
    unbalanced_batches = count_if(F.abs("imbalance") > BALANCE_TOLERANCE)
    null_emails = count_if(col("email").isNull()).cast("decimal(20,0)")
    null_email_pct = try_divide(null_emails * 100, count("*")).cast("decimal(5,2)")
    return [
        Assertion(
            1,
            "transactions without an account id",
            "doubtful_transactions",
            null_account_ids,
        ),
        Assertion(
            2, "accounts with a malformed sort code", "accounts", invalid_sort_codes
        ),
        Assertion(
            3, "addresses without a postcode", "addresses", null_postcodes, 0, "WARNING"
        ),
        Assertion(
            4,
            "transactions of zero",
            "doubtful_transactions",
            count_if(col("amount") == 0),
            0,
            "WARNING",
        ),
        Assertion(
            5,
            "ledger batches that do not balance",
            "ledger_batches",
            unbalanced_batches,
            0,
            "CRITICAL",
        ),
        Assertion(
            6, "hours since customers arrived", "customers", age_hours, MAX_AGE_HOURS
        ),
        Assertion(
            7,
            "hours since credit scores arrived",
            "credit_scores",
            age_hours,
            MAX_AGE_HOURS,
            "HIGH",
        ),
        Assertion(
            8,
            "hours since risk assessments arrived",
            "risk_assessments",
            age_hours,
            MAX_AGE_HOURS,
            "HIGH",
        ),
        Assertion(
            9,
            "hours since alerts arrived",
            "aml_alerts",
            age_hours,
            MAX_AGE_HOURS,
            "CRITICAL",
        ),
        Assertion(
            10,
            "accounts without a customer",
            "unknown_owners",
            coalesce(F.sum("owned"), lit(0)),
            0,
            "HIGH",
        ),
        Assertion(
            12, "active customers never screened", "unscreened_customers", count("*")
        ),
        Assertion(
            13, "percentage of customers without email", "customers", null_email_pct, 5
        ),
    ]


def load_assertion_subject(spark: SparkSession, source: str, subject: str) -> DataFrame:
    """Load an assertion's input: a derived dataset defined here, or otherwise a source table or feed."""
    match subject:
        case "doubtful_transactions":
            raw_df = current_records(spark, source, "bank_transactions")
            return raw_df.where(
                col("account_id").isNull() | (col("amount") == 0)
            ).dropDuplicates(["txn_id"])
        case "addresses":
            return current_records(spark, source, "customers").select(
                inline("addresses")
            )
        case "ledger_batches":
            batches = current_records(spark, source, "ledger_lines").groupBy("batch_id")
            return batches.agg(
                F.sum(col("debit_amount") - col("credit_amount")).alias("imbalance")
            )
        case "unknown_owners":
            owners = (
                current_records(spark, source, "accounts")
                .groupBy("customer_id")
                .agg(count("*").alias("owned"))
            )
            return owners.join(
                current_records(spark, source, "customers"), "customer_id", "left_anti"
            )
        case "unscreened_customers":
            screened_ids = (
                current_records(spark, source, "screenings")
                .select("customer_id")
                .distinct()
            )
            active_customers = current_records(spark, source, "customers").where(
                col("is_active")
            )
            return active_customers.join(screened_ids, "customer_id", "left_anti")
    return current_records(spark, source, subject)


def dq_source_assertions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    assertions: Sequence[Assertion] | None = None,
) -> DataFrame:
    """Run assertions on the source feeds and record each result. An assertion that cannot be evaluated fails.

    The pass count and the failure counts by severity are written to ``dq_source_summary``.
    """
    target = target or new_scratch_path(spark)
    by_number = {
        assertion.number: assertion
        for assertion in assertions or build_nightly_assertions(run_time)
    }

    def build_query(numbers: tuple[int, ...]) -> DataFrame:
        df = load_assertion_subject(spark, source, by_number[numbers[0]].subject)
        return df.agg(*(by_number[number].measure.cast("double") for number in numbers))

    # Batch assertions by subject so they share one scan. If a batch errors, retry its assertions individually.
    subjects = {assertion.subject for assertion in by_number.values()}
    batches = [
        tuple(number for number in by_number if by_number[number].subject == subject)
        for subject in subjects
    ]
    metrics = run_checks_concurrently(spark, batches, build_query)
    metrics |= run_checks_concurrently(
        spark,
        [
            (number,)
            for numbers in batches
            if numbers not in metrics
            for number in numbers
        ],
        build_query,
    )
    actuals = {
        number: value
        for numbers, row in metrics.items()
        for number, value in zip(numbers, row)
    }

    rows = [
        {
            "assertion_no": number,
            "description": assertion.description,
            "actual": actuals.get(number),
            "threshold": float(assertion.threshold),
            "severity": assertion.severity,
        }
        for number, assertion in by_number.items()
    ]
    schema = "assertion_no int, description string, actual double, threshold double, severity string"
    results = (
        spark.createDataFrame(pa.Table.from_pylist(rows), schema)
        .coalesce(1)
        .withColumn(
            "status", when(col("actual") <= col("threshold"), "PASS").otherwise("FAIL")
        )
        .withColumn("run_time", lit(run_time.isoformat()).cast("timestamp_ntz"))
    )
    results.write.mode("overwrite").parquet(
        f"{target}/dq_source_results/run_date={run_time.date()}"
    )

    failure_severity = when(col("status") == "FAIL", col("severity")).alias("severity")
    summary = results.groupBy("run_time", "status", failure_severity).agg(
        count("*").alias("assertions")
    )
    summary.write.mode("overwrite").parquet(
        f"{target}/dq_source_summary/run_date={run_time.date()}"
    )
    return results.select("assertion_no", "actual", "threshold", "status", "severity")


def dq_warehouse_assertions(
    spark: SparkSession, source: str, target: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate the warehouse before its marts are released: key fields, foreign keys, completeness and liquidity."""
    fact_key_schema = (
        "txn_id bigint, date_key int, customer_key bigint, account_key bigint"
    )
    fact = spark.read.schema(fact_key_schema).parquet(f"{target}/fact_transactions")
    dates = spark.read.parquet(f"{target}/dim_date")
    customers = spark.read.parquet(f"{target}/dim_customer")
    accounts = spark.read.parquet(f"{target}/dim_account")
    customer_mart = spark.read.parquet(f"{target}/rpt_customer_360")
    liquidity = spark.read.parquet(f"{target}/rpt_liquidity_coverage")
    transactions = spark.read.schema(schemas.TRANSACTIONS_SCHEMA).parquet(
        f"{source}/bank_transactions.parquet"
    )

    # The first two columns of each check are the number of rows checked and the number of violations.
    has_null_key_field = (
        col("customer_id").isNull()
        | col("full_name").isNull()
        | col("customer_type").isNull()
    )
    checks = {
        "customer_360_key_fields": customer_mart.agg(
            count("*"), count_if(has_null_key_field)
        ),
        "fact_date_key": orphan_counts(
            fact.select("date_key"), dates.select("date_key")
        ),
        "fact_customer_key": orphan_counts(
            fact.select("customer_key"), customers.select("customer_key")
        ),
        "fact_account_key": orphan_counts(
            fact.select("account_key"), accounts.select("account_key")
        ),
        "fact_completeness": orphan_counts(
            transactions.select("txn_id"), fact.select("txn_id"), once_per_key=True
        ),
        "lcr_minimum": liquidity.agg(
            count("*"), count_if(col("lcr_ratio") < MINIMUM_COVERAGE)
        ),
    }
    counts = dict.fromkeys(checks, (None, None)) | run_checks_concurrently(
        spark, checks, checks.get
    )

    rows = [
        {"check_name": name, "rows_checked": row[0], "violations": row[1]}
        for name, row in counts.items()
    ]
    results = (
        spark.createDataFrame(
            pa.Table.from_pylist(rows),
            "check_name string, rows_checked bigint, violations bigint",
        )
        .withColumn("status", when(col("violations") == 0, "PASS").otherwise("FAIL"))
        .withColumn("run_time", lit(run_time.isoformat()).cast("timestamp_ntz"))
    )
    results.coalesce(1).write.mode("overwrite").parquet(
        f"{target}/dq_warehouse_results/run_date={run_time.date()}"
    )
    return results.drop("run_time")


def dq_referential_integrity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    relationships: Mapping[str, Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Count orphan rows for each relationship. Null foreign keys are ignored."""
    target = target or new_scratch_path(spark)

    def count_orphans(name: str) -> DataFrame:
        child_table, child_column = relationships[name].child.split(".")
        parent_table, parent_column = relationships[name].parent.split(".")
        child_df = (
            current_records(spark, source, child_table).select(child_column).dropna()
        )
        return orphan_counts(
            child_df, current_records(spark, source, parent_table).select(parent_column)
        )

    counts = run_checks_concurrently(spark, relationships, count_orphans)
    rows = []
    for name, relationship in relationships.items():
        row = counts.get(
            name, Row(rows_checked=None, orphan_rows=None, missing_keys=None)
        )
        rows.append(
            {
                "check_name": name,
                **row.asDict(),
                "passed": row.orphan_rows == relationship.expected_orphans,
            }
        )

    schema = "check_name string, rows_checked bigint, orphan_rows bigint, missing_keys bigint, passed boolean"
    results = spark.createDataFrame(pa.Table.from_pylist(rows), schema)
    output_df = results.withColumn(
        "run_time", lit(run_time.isoformat()).cast("timestamp_ntz")
    )
    output_df.coalesce(1).write.mode("overwrite").parquet(
        f"{target}/dq_integrity_results/run_date={run_time.date()}"
    )
    return results


def evaluate_volume_bounds(
    spark: SparkSession,
    bounds: Mapping[str, VolumeBound],
    counts: Mapping[str, int],
    customer_count: int | None,
) -> DataFrame:
    """Return each bound's ``name``, row count, limits and pass/fail result. A missing count or limit fails."""

    def scale_limit(base_limit: int, bound: VolumeBound) -> int | None:
        if not bound.is_scaled:
            return base_limit
        return (
            None
            if customer_count is None
            else base_limit * customer_count // BASE_CUSTOMER_COUNT
        )

    rows = [
        {
            "name": name,
            "row_count": counts.get(bound.table),
            "min_rows": scale_limit(bound.least, bound),
            "max_rows": scale_limit(bound.most, bound),
        }
        for name, bound in bounds.items()
    ]
    schema = "name string, row_count bigint, min_rows bigint, max_rows bigint"
    is_within_bounds = col("row_count").between(col("min_rows"), col("max_rows"))
    results = spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(1)
    return results.withColumn("passed", coalesce(is_within_bounds, lit(False)))


def dq_volume_bounds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
    bounds: Mapping[str, VolumeBound] = VOLUME_BOUNDS,
) -> DataFrame:
    """Check each feed's record count against bounds scaled by customer count. An unreadable feed fails."""
    target = target or new_scratch_path(spark)
    tables = {"customers", *(bound.table for bound in bounds.values())}
    metrics = run_checks_concurrently(
        spark,
        tables,
        lambda table: current_records(spark, source, table).agg(count("*")),
    )
    counts = {table: row[0] for table, row in metrics.items()}

    results = evaluate_volume_bounds(
        spark, bounds, counts, counts.get("customers")
    ).withColumnRenamed("name", "feed")
    output_df = results.withColumn(
        "run_time", lit(run_time.isoformat()).cast("timestamp_ntz")
    )
    output_df.write.mode("overwrite").parquet(
        f"{target}/dq_volume_results/run_date={run_time.date()}"
    )
    return results


def dq_warehouse_volumes(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime = RUN_TIME,
    bounds: Sequence[VolumeBound] = WAREHOUSE_BOUNDS,
) -> DataFrame:
    """Check warehouse table row counts against their bounds to detect loads that dropped or duplicated rows.

    Scaled bounds use the source customer count. A missing or unreadable table fails.
    """

    def count_rows(table: str | None) -> DataFrame:
        if table is None:
            return current_records(spark, source, "customers").agg(count("*"))
        # An explicit schema makes a partitioned table with no files yet read as empty instead of raising an error.
        return (
            spark.read.schema("any_column int")
            .parquet(f"{target}/{table}")
            .agg(count("*"))
        )

    by_table = {bound.table: bound for bound in bounds}
    counts = {
        table: row[0]
        for table, row in run_checks_concurrently(
            spark, [None, *by_table], count_rows
        ).items()
    }

    results = evaluate_volume_bounds(
        spark, by_table, counts, counts.get(None)
    ).withColumnRenamed("name", "table_name")
    output_df = results.withColumn(
        "run_time", lit(run_time.isoformat()).cast("timestamp_ntz")
    )
    output_df.write.mode("overwrite").parquet(
        f"{target}/dq_warehouse_volume_results/run_date={run_time.date()}"
    )
    return results


def build_declared_rules() -> list[Rule]:
    """Build the accepted-value, range and format rules declared by the source systems."""
    kyc_status = col("kyc_status")
    risk_rating = col("risk_rating")
    status = col("status")
    sort_code = col("sort_code")
    score = col("score_value")
    risk_score = col("risk_score")
    debit = col("debit_amount")
    credit = col("credit_amount")
    debit_credit_text = concat_ws("/", debit.cast("string"), credit.cast("string"))
    is_one_sided = ((debit > 0) & (credit == 0)) | ((debit == 0) & (credit > 0))
    return [
        Rule(
            "kyc_status",
            "customers",
            kyc_status,
            kyc_status.isin(*schemas.KYC_STATUSES),
        ),
        Rule(
            "risk_rating",
            "customers",
            risk_rating,
            risk_rating.isin(*schemas.RISK_RATINGS),
        ),
        Rule(
            "account_status", "accounts", status, status.isin(*schemas.ACCOUNT_STATUSES)
        ),
        Rule("sort_code", "accounts", sort_code, sort_code.rlike(SORT_CODE_PATTERN)),
        Rule(
            "score_value",
            "credit_scores",
            score,
            score.between(schemas.LOWEST_SCORE, schemas.HIGHEST_SCORE),
        ),
        Rule("risk_score", "alerts", risk_score, risk_score.between(0, 100)),
        Rule("debit_or_credit", "gl_entries", debit_credit_text, is_one_sided),
    ]


def dq_constraint_violations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Write one row per record and violated rule, including the invalid value.

    Each table is scanned once for all its rules. Deduplication runs on the violations because there are few of them.
    """
    target = target or new_scratch_path(spark)
    rules = rules or build_declared_rules()

    result_dfs = []
    for table in dict.fromkeys(rule.table for rule in rules):
        df = current_records(spark, source, table)
        violation_exprs = [
            when(
                ~rule.holds,
                struct(
                    lit(rule.name).alias("rule"),
                    rule.value.cast("string").alias("bad_value"),
                ),
            )
            for rule in rules
            if rule.table == table
        ]
        result_dfs.append(
            df.select(
                col(df.columns[0]).alias("source_id"), inline(array(*violation_exprs))
            )
        )
    violations = (
        reduce(DataFrame.unionByName, result_dfs)
        .where(col("rule").isNotNull())
        .select("rule", "source_id", "bad_value")
        .distinct()
    )
    violations.write.mode("overwrite").parquet(f"{target}/dq_violations")
    return spark.read.parquet(f"{target}/dq_violations")


def dq_value_lists(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Sequence[AcceptedValues] = ACCEPTED_VALUES,
) -> DataFrame:
    """Validate categorical columns against their accepted values, counting null and unlisted values per rule.

    Each violation's row ID, rule and value are written to ``dq_unlisted_values``. Each feed is scanned once for all
    its rules. Only invalid rows keep their IDs, so valid rows aggregate to a single count per rule.
    """
    target = target or new_scratch_path(spark)
    rules_by_name = {f"{rule.record_type}.{rule.column}": rule for rule in rules}

    result_dfs = []
    for feed in dict.fromkeys(rule.feed for rule in rules):
        feed_rules = {
            name: rule for name, rule in rules_by_name.items() if rule.feed == feed
        }
        df = spark.read.schema(schemas.FEED_SCHEMAS[feed]).parquet(
            f"{source}/{feed}.parquet"
        )
        row_id = col(df.columns[0])
        checks = []
        for name, rule in feed_rules.items():
            value = col(rule.column)
            is_applicable = col("record_type") == rule.record_type
            if rule.status:
                is_applicable &= col("status") == rule.status
            is_invalid = value.isNull() | ~value.isin(*rule.allowed)
            violation = when(
                is_invalid,
                struct(row_id.alias("id"), value.cast("string").alias("value")),
            )
            checks.append(
                when(
                    is_applicable,
                    struct(lit(name).alias("rule"), violation.alias("offence")),
                )
            )
        checked_df = df.select(
            row_id, array_compact(array(*checks)).alias("checks")
        ).where(size("checks") > 0)
        if feed in schemas.FEEDS_WITH_DUPLICATES:
            checked_df = checked_df.distinct()
        result_dfs.append(checked_df.select(inline("checks")))

    path = new_scratch_path(spark)
    reduce(DataFrame.unionByName, result_dfs).groupBy(
        "rule", "offence.id", "offence.value"
    ).count().write.parquet(path)
    row_counts = spark.read.parquet(path).toDF("rule", "source_id", "bad_value", "rows")
    is_violation = col("source_id").isNotNull()
    row_counts.where(is_violation).drop("rows").write.mode("overwrite").parquet(
        f"{target}/dq_unlisted_values"
    )

    counts_by_rule = row_counts.groupBy("rule").agg(
        F.sum("rows").alias("rows_checked"),
        count_if(is_violation & col("bad_value").isNull()).alias("null_rows"),
        count("bad_value").alias("unlisted_rows"),
    )
    return (
        spark.createDataFrame(pa.table({"rule": list(rules_by_name)}))
        .join(counts_by_rule, "rule", "left")
        .fillna(0)
        .withColumn("passed", col("null_rows") + col("unlisted_rows") == 0)
    )
