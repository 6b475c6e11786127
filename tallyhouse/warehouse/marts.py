"""Data marts for customers, products, lending, alerts and complaints.

Transactions are pre-aggregated by account or by day before joining, so high-volume accounts do not cause
join skew. The transformations that take DataFrames are also used by the nightly load,
which passes in its stored tables instead of the raw extracts.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    desc,
    explode,
    extract,
    floor,
    greatest,
    least,
    lit,
    make_ym_interval,
    map_from_entries,
    max_by,
    quarter,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    weekday,
    when,
    year,
)

from tallyhouse.defaults import (
    DAYS_IN_YEAR,
    HIGH_RISK_SCORE,
    HISTORY_START,
    REPORT_DATE,
)
from tallyhouse.functions.conventions import date_key, map_city_to_region, score_band
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import ARREARS_STATUSES, LENDING_CATEGORIES, MONEY_TYPE
from tallyhouse.storage import overwrite_partitions, new_scratch_path
from tallyhouse.warehouse.dimensions import (
    FISCAL_OFFSET_MONTHS,
    build_customer_dimension,
    is_bank_holiday,
    build_product_dimension,
)
from tallyhouse.warehouse.facts import compute_balance_intervals

RECENT_MONTHS = 3

# Maps each ageing bucket to its minimum number of days past due.
AGEING_BUCKETS = {
    "1-30_days": 1,
    "31-60_days": 31,
    "61-90_days": 61,
    "91-180_days": 91,
    "181-365_days": 181,
    "over_365_days": 366,
}
REPAYMENT_INTERVAL_DAYS = 30
OUTSTANDING_TO_ARREARS_RATIO = Decimal("1.5")
PROVISION_RATE = Decimal("0.2")

# A complaint must receive a final response within eight weeks.
RESPONSE_DEADLINE_DAYS = 56


def build_customer_360(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    complaints: DataFrame,
    report_date: date,
) -> DataFrame:
    """Build the customer mart, with one row per customer dimension row. ``accounts`` must include product columns.

    Each row of ``transactions`` represents ``txn_count`` transactions with the same account, date, status and sign.
    """
    amount = col("amount")
    txn_date = col("txn_date")
    is_recent = txn_date >= add_months(lit(report_date), -RECENT_MONTHS)
    account_activity = transactions.groupBy("account_id").agg(
        F.sum(
            when((col("status") == "completed") & (txn_date <= report_date), amount)
        ).alias("moved"),
        F.sum(when(is_recent, col("txn_count"))).alias("recent_count"),
        F.sum(when(is_recent & (amount > 0), amount)).alias("recent_credits"),
        F.sum(when(is_recent & (amount < 0), -amount)).alias("recent_debits"),
        F.max(when(is_recent, txn_date)).alias("last_recent_date"),
    )
    holdings = (
        accounts.join(account_activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count_if(col("status") == "active").alias("num_active_accounts"),
            count_distinct("product_category").alias("num_products"),
            F.sum(col("opening_balance") + coalesce("moved", lit(0)))
            .cast(MONEY_TYPE)
            .alias("total_balance"),
            F.sum("recent_count").alias("txn_count_3m"),
            F.sum("recent_credits").cast(MONEY_TYPE).alias("txn_total_credit_3m"),
            F.sum("recent_debits").cast(MONEY_TYPE).alias("txn_total_debit_3m"),
            F.max("last_recent_date").alias("last_txn_date"),
        )
    )
    alert_counts = alerts.groupBy("customer_id").agg(
        count("*").alias("aml_alert_count")
    )
    complaint_counts = complaints.groupBy("customer_id").agg(
        count_distinct("record_id").alias("complaint_count")
    )

    metric_columns = holdings.drop("customer_id", "last_txn_date").columns
    age = floor((date_key(lit(report_date)) - date_key("date_of_birth")) / 10_000).cast(
        "int"
    )
    tenure = (
        (report_date.year - year("effective_from")) * 12
        + report_date.month
        - F.month("effective_from")
    )
    return (
        customers.join(holdings, "customer_id", "left")
        .join(alert_counts, "customer_id", "left")
        .join(complaint_counts, "customer_id", "left")
        .fillna(0, [*metric_columns, "aml_alert_count", "complaint_count"])
        .select(
            "customer_id",
            "full_name",
            "customer_type",
            age.alias("age"),
            "postcode",
            "city",
            when(col("city").isNull(), "Unknown")
            .otherwise(map_city_to_region(col("city")))
            .alias("region"),
            tenure.alias("tenure_months"),
            *metric_columns,
            "last_txn_date",
            "risk_rating",
            "kyc_status",
            "credit_score_band",
            "aml_alert_count",
            "customer_segment",
            "preferred_channel",
            "complaint_count",
            lit(report_date).alias("report_date"),
        )
    )


def rpt_customer_360(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the customer mart: profile, accounts, balance, three months of activity, alerts and complaints."""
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
        .select("txn_id", "account_id", "txn_date", "amount", "status")
        .distinct()
    )
    alert_versions = spark.read.schema(schemas.ALERTS_SCHEMA).parquet(
        f"{source}/aml_alerts.parquet"
    )
    crm_records = spark.read.schema(schemas.CRM_SCHEMA).parquet(
        f"{source}/crm_records.parquet"
    )
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    record_type = col("record_type")
    dim_customer = build_customer_dimension(
        customers,
        crm_records.where(record_type == "contact"),
        risk_records.where(record_type == "credit_score"),
        risk_records.where(record_type == "assessment"),
    )
    mart = build_customer_360(
        dim_customer,
        accounts.join(build_product_dimension(reference_data), "product_id"),
        transactions.withColumn("txn_count", lit(1)),
        alert_versions.groupBy("alert_id").agg(
            max_by("customer_id", "updated_at").alias("customer_id")
        ),
        crm_records.where(record_type == "complaint"),
        report_date,
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_customer_360")
    return spark.read.parquet(f"{target}/rpt_customer_360").drop("report_date")


def build_product_performance(
    accounts: DataFrame, completed_txns: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate account volumes, balances and arrears by product. ``accounts`` must include product columns."""
    month = as_of.replace(day=1)
    net_amounts = (
        completed_txns.where(col("txn_date") <= as_of)
        .groupBy("account_id")
        .agg(F.sum("amount").alias("moved"))
    )
    balance = (col("opening_balance") + coalesce("moved", lit(0))).cast(MONEY_TYPE)
    in_arrears = col("status").isin(*ARREARS_STATUSES)
    return (
        accounts.join(net_amounts, "account_id", "left")
        .groupBy(
            lit(month).alias("report_month"),
            "product_id",
            "product_code",
            "product_name",
            "product_category",
        )
        .agg(
            count_if(col("status") == "active").alias("active_accounts"),
            count_if(col("opened_date") >= month).alias("new_accounts"),
            count_if(col("status") == "closed").alias("closed_accounts"),
            F.sum(balance).cast(MONEY_TYPE).alias("total_balance"),
            (F.sum(balance).cast(MONEY_TYPE) / count("*"))
            .cast(MONEY_TYPE)
            .alias("avg_balance"),
            count_if(in_arrears).alias("arrears_count"),
            F.sum(when(in_arrears & (balance < 0), -balance).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("arrears_outstanding"),
        )
        .drop("product_id")
    )


def rpt_product_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write one month of the product mart: account volumes, balances and arrears. Other partitions are preserved."""
    target = target or new_scratch_path(spark)
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    completed_txns = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )

    mart = build_product_performance(
        accounts.join(build_product_dimension(reference_data), "product_id"),
        completed_txns,
        as_of,
    )
    table = f"{target}/rpt_product_performance"
    month = as_of.replace(day=1)
    mart.drop("report_month").write.mode("overwrite").parquet(
        f"{table}/report_month={month}"
    )
    return (
        spark.read.schema(mart.schema)
        .parquet(table)
        .where(col("report_month") == month)
        .select(*mart.columns)
    )


def rpt_interest_margin(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_month: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Write monthly interest income, interest expense and net interest margin (in percent) for each product.

    Simple interest accrues daily on every open account, as income on debit balances and expense on credit balances.
    Each balance is weighted by the days in its interval, which avoids exploding to one row per account per day.
    The monthly partitions from ``first_month`` to ``last_day`` are overwritten, and all others are preserved.
    """
    target = target or new_scratch_path(spark)
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    completed_txns = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )

    first_day = first_month.replace(day=1)
    month = col("report_month")
    balance = col("ledger_balance")
    start = greatest("since", "opened_date")
    end = least("until", "closed_date")
    months_spanned = sequence(
        trunc(start, "month"), end, make_ym_interval(months=lit(1))
    )
    accrual_days = datediff(least(end, F.last_day(month)), greatest(start, month)) + 1
    balance_days = (
        compute_balance_intervals(accounts, completed_txns, first_day, last_day)
        .join(accounts, "account_id")
        .where(start <= end)
        .withColumn("report_month", explode(months_spanned))
        .groupBy(month, "product_id")
        .agg(
            F.sum(accrual_days).alias("account_days"),
            F.sum(greatest(-balance, lit(0)) * accrual_days)
            .cast("decimal(22,2)")
            .alias("lent"),
            F.sum(greatest(balance, lit(0)) * accrual_days)
            .cast("decimal(22,2)")
            .alias("deposited"),
        )
    )

    # The narrow decimal casts above leave each division enough scale to avoid double rounding.
    lent = col("lent")
    deposited = col("deposited")
    rate = coalesce("interest_rate", lit(Decimal(0)))
    margin = try_divide(
        ((lent - deposited) * rate * 100).cast("decimal(28,4)"), lent + deposited
    )
    mart = balance_days.join(
        build_product_dimension(reference_data), "product_id"
    ).select(
        month,
        "product_id",
        "product_code",
        "account_days",
        ((lent + deposited) / dayofmonth(F.last_day(month)))
        .cast(MONEY_TYPE)
        .alias("avg_book_balance"),
        (lent * rate / DAYS_IN_YEAR).cast(MONEY_TYPE).alias("total_interest_income"),
        (deposited * rate / DAYS_IN_YEAR)
        .cast(MONEY_TYPE)
        .alias("total_interest_expense"),
        margin.cast("decimal(8,4)").alias("net_interest_margin"),
    )
    table = f"{target}/rpt_interest_margin"
    months = {
        date.fromordinal(day).replace(day=1)
        for day in range(first_day.toordinal(), last_day.toordinal() + 1)
    }
    overwrite_partitions(mart, table, ["report_month"], zip(months))
    return (
        spark.read.schema(mart.schema)
        .parquet(table)
        .where(month.between(first_day, last_day))
        .select(mart.columns)
    )


def build_arrears_ageing(
    accounts: DataFrame, completed_txns: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate arrears by lending category and ageing bucket, zero-filling empty groups so monthly reports align.

    A repayment is due a fixed interval after the last one, or after the account was opened.
    """
    account_activity = (
        completed_txns.where(col("txn_date") <= report_date)
        .groupBy("account_id")
        .agg(
            F.sum("amount").alias("moved"),
            F.max(when(col("amount") > 0, col("txn_date"))).alias("last_paid"),
        )
    )
    balance = col("opening_balance") + coalesce("moved", lit(0))
    days_past_due = (
        datediff(lit(report_date), coalesce("last_paid", "opened_date"))
        - REPAYMENT_INTERVAL_DAYS
    )
    bucket = coalesce(
        *(
            when(days_past_due >= min_days, name)
            for name, min_days in reversed(AGEING_BUCKETS.items())
        )
    )
    arrears_totals = (
        accounts.where(
            col("status").isin(*ARREARS_STATUSES)
            & col("product_category").isin(*LENDING_CATEGORIES)
        )
        .join(account_activity, "account_id", "left")
        .groupBy("product_category", bucket.alias("ageing_bucket"))
        .agg(
            count("*").alias("account_count"),
            F.sum(when(balance < 0, -balance))
            .cast(MONEY_TYPE)
            .alias("total_outstanding"),
        )
    )
    category_bucket_grid = (
        accounts.sparkSession.range(1, numPartitions=1)
        .select(lit(report_date).alias("report_date"))
        .withColumn("product_category", explode(lit(list(LENDING_CATEGORIES))))
        .withColumn("ageing_bucket", explode(lit(list(AGEING_BUCKETS))))
    )
    return (
        category_bucket_grid.join(
            arrears_totals, ["product_category", "ageing_bucket"], "left"
        )
        .fillna(0, ["account_count", "total_outstanding"])
        .select(*category_bucket_grid.columns, "account_count", "total_outstanding")
        .withColumn(
            "total_arrears_amount",
            (col("total_outstanding") / OUTSTANDING_TO_ARREARS_RATIO).cast(MONEY_TYPE),
        )
        .withColumn(
            "provision_amount",
            (col("total_outstanding") * PROVISION_RATE).cast(MONEY_TYPE),
        )
    )


def rpt_arrears_ageing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Write the arrears mart: overdue lending by product category and days past due, with provisions."""
    target = target or new_scratch_path(spark)
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    # Few accounts are overdue. Materializing them gives Spark an accurate size estimate, so it filters out
    # the other accounts' transactions before the deduplication shuffle.
    scratch_path = new_scratch_path(spark)
    lending_products = build_product_dimension(reference_data).where(
        col("product_category").isin(*LENDING_CATEGORIES)
    )
    overdue = accounts.where(col("status").isin(*ARREARS_STATUSES)).join(
        lending_products, "product_id"
    )
    overdue = overdue.select(
        "account_id", "status", "opened_date", "opening_balance", "product_category"
    )
    overdue.write.parquet(scratch_path)
    overdue = spark.read.schema(overdue.schema).parquet(scratch_path)
    completed_txns = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .join(overdue, "account_id", "left_semi")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )

    mart = build_arrears_ageing(overdue, completed_txns, report_date)
    mart.write.mode("overwrite").parquet(f"{target}/rpt_arrears_ageing")
    return spark.read.parquet(f"{target}/rpt_arrears_ageing")


def rpt_credit_applications(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write credit application volumes and decisions by month, product and the applicant's score band.

    The approval rate counts only approved and declined applications, since the others have had no decision.
    """
    target = target or new_scratch_path(spark)
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    group_keys = ["report_month", "product_id", "score_band"]
    is_approved = col("status") == "approved"
    requested_amount = coalesce("requested_amount", lit(0))
    application_metrics = (
        risk_records.where(col("record_type") == "application")
        .withColumns(
            {
                "report_month": trunc("record_date", "month"),
                "score_band": score_band(col("score_value")),
            }
        )
        .groupBy(group_keys)
        .agg(
            count("*").alias("applications"),
            count_if(is_approved).alias("approved"),
            count_if(col("status") == "declined").alias("declined"),
            F.sum(requested_amount).cast(MONEY_TYPE).alias("requested_amount"),
            F.sum(when(is_approved, requested_amount).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("approved_amount"),
        )
        .withColumn(
            "approval_pct",
            try_divide(col("approved") * 100.0, col("approved") + col("declined")),
        )
    )
    enriched = application_metrics.join(
        build_product_dimension(reference_data), "product_id", "left"
    )
    mart = enriched.select(
        *group_keys, "product_category", *application_metrics.drop(*group_keys).columns
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_credit_applications")
    return spark.read.parquet(f"{target}/rpt_credit_applications")


def build_aml_summary(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Build one summary row per month in which alerts were raised, counting each alert under its current status."""
    alerts = alerts.withColumn("report_month", trunc(to_date("alert_date"), "month"))
    counts_by_type = (
        alerts.groupBy("report_month", "alert_type")
        .count()
        .groupBy("report_month")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct("alert_type", "count")))
            ).alias("alerts_by_type")
        )
    )
    status = col("status")
    resolution_days = extract(lit("DAY"), col("resolution_date") - col("alert_date"))
    high_risk_customer = when(col("risk_score") > HIGH_RISK_SCORE, col("customer_id"))
    monthly_metrics = alerts.groupBy("report_month").agg(
        count("*").alias("total_alerts"),
        count_if(status == "open").alias("alerts_open"),
        count_if(status == "closed").alias("alerts_closed"),
        count_if(status == "escalated").alias("alerts_escalated"),
        count_if(status == "sar_filed").alias("sars_filed"),
        count_if(status == "false_positive")
        .cast("decimal(20,0)")
        .alias("false_positives"),
        F.sum(resolution_days).cast("decimal(20,0)").alias("resolution_days"),
        count(resolution_days).alias("resolved"),
        count_distinct(high_risk_customer).alias("high_risk_customers"),
        F.sum("trigger_amount").cast(MONEY_TYPE).alias("total_suspicious_amount"),
    )
    case_counts = (
        cases.unpivot([], ["record_date", "closed_date"], "event", "day")
        .groupBy(trunc("day", "month").alias("report_month"))
        .agg(
            count_if(col("event") == "record_date").alias("cases_opened"),
            count_if(col("event") == "closed_date").alias("cases_closed"),
        )
    )
    return (
        monthly_metrics.join(counts_by_type, "report_month")
        .join(case_counts, "report_month", "left")
        .fillna(0, ["cases_opened", "cases_closed", "total_suspicious_amount"])
        .select(
            "report_month",
            "total_alerts",
            "alerts_by_type",
            "alerts_open",
            "alerts_closed",
            "alerts_escalated",
            "sars_filed",
            (col("false_positives") * 100 / col("total_alerts"))
            .cast("decimal(5,2)")
            .alias("false_positive_rate"),
            try_divide("resolution_days", "resolved")
            .cast("decimal(9,1)")
            .alias("avg_resolution_days"),
            "cases_opened",
            "cases_closed",
            "high_risk_customers",
            "total_suspicious_amount",
        )
    )


def rpt_aml_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the monthly summary of anti-money-laundering alerts: volumes, outcomes, time to resolution and cases."""
    target = target or new_scratch_path(spark)
    risk_records = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    latest_alerts = (
        spark.read.schema(schemas.ALERTS_SCHEMA)
        .parquet(f"{source}/aml_alerts.parquet")
        .withColumn(
            "recency",
            row_number().over(
                Window.partitionBy("alert_id").orderBy(desc("updated_at"))
            ),
        )
        .where(col("recency") == 1)
    )

    mart = build_aml_summary(
        latest_alerts, risk_records.where(col("record_type") == "aml_case")
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_aml_summary")
    return spark.read.parquet(f"{target}/rpt_aml_summary")


def rpt_complaints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write the complaints mart: volumes, resolutions, missed deadlines and compensation by month and category.

    Metrics reflect the state on ``as_of``; a complaint resolved after that date counts as still open.
    """
    target = target or new_scratch_path(spark)
    received_date = to_date("record_ts")
    complaints = (
        spark.read.schema(schemas.CRM_SCHEMA)
        .parquet(f"{source}/crm_records.parquet")
        .where((col("record_type") == "complaint") & (received_date <= as_of))
        .select(
            "record_id",
            "record_ts",
            "category",
            "resolution_date",
            "compensation_amount",
        )
        .distinct()
    )

    is_resolved = col("resolution_date") <= as_of
    days_open = datediff(least("resolution_date", lit(as_of)), received_date)
    mart = (
        complaints.groupBy(
            trunc(received_date, "month").alias("report_month"), "category"
        )
        .agg(
            count("*").alias("complaints"),
            count_if(is_resolved).alias("resolved"),
            count_if(days_open > RESPONSE_DEADLINE_DAYS).alias("past_deadline"),
            avg(when(is_resolved, days_open)).alias("avg_resolution_days"),
            F.sum(when(is_resolved, col("compensation_amount")))
            .cast(MONEY_TYPE)
            .alias("compensation"),
        )
        .fillna(0, ["compensation"])
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_complaints")
    return spark.read.parquet(f"{target}/rpt_complaints")


def rpt_fiscal_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write completed transaction totals by fiscal quarter and day type: working day, weekend or bank holiday."""
    target = target or new_scratch_path(spark)
    completed_txns = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "txn_date", "amount")
        .distinct()
    )

    amount = col("amount")
    txn_date = col("txn_date")
    fiscal_date = add_months(txn_date, -FISCAL_OFFSET_MONTHS)
    day_type = (
        when(is_bank_holiday(txn_date), "bank_holiday")
        .when(weekday(txn_date) >= 5, "weekend")
        .otherwise("working")
    )
    mart = (
        completed_txns.groupBy(txn_date)
        .agg(
            count("*").alias("txn_count"),
            F.sum(when(amount > 0, amount).otherwise(0)).alias("credit_total"),
            F.sum(when(amount < 0, -amount).otherwise(0)).alias("debit_total"),
        )
        .withColumns(
            {
                "fiscal_year": year(fiscal_date),
                "fiscal_quarter": quarter(fiscal_date),
                "day_kind": day_type,
            }
        )
        .groupBy("fiscal_year", "fiscal_quarter", "day_kind")
        .agg(
            count("*").alias("active_days"),
            F.sum("txn_count").alias("txn_count"),
            F.max("txn_count").alias("peak_day_count"),
            F.sum("credit_total").cast(MONEY_TYPE).alias("credit_total"),
            F.sum("debit_total").cast(MONEY_TYPE).alias("debit_total"),
        )
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_fiscal_activity")
    return spark.read.parquet(f"{target}/rpt_fiscal_activity")
