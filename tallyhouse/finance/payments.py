"""Payment jobs: scheme flows and settlement, failed and missed payments, FX conversion and ledger reconciliation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exists,
    greatest,
    inline,
    last,
    lit,
    month,
    sequence,
    size,
    struct,
    to_date,
    transform,
    trunc,
    when,
    year,
)

from tallyhouse.defaults import (
    BALANCE_TOLERANCE,
    HISTORY_START,
    REPORT_DATE,
    REPORTING_CURRENCY,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE
from tallyhouse.storage import new_scratch_path

# An instruction still in flight after this many days is reported as stuck.
STUCK_AFTER_DAYS = 3

# Collection interval for each mandate frequency, and the grace period allowed after a due date.
PERIOD_DAYS = {"weekly": 7, "fortnightly": 14}
PERIOD_MONTHS = {"monthly": 1, "quarterly": 3, "annually": 12}
GRACE_DAYS = 3


def scheme_daily_flow(spark: SparkSession, source: str) -> DataFrame:
    """Report outbound payments, inbound payments and the net position per scheme, day and currency."""
    payments = spark.read.schema(schemas.PAYMENTS_SCHEMA).parquet(
        f"{source}/payments.parquet"
    )
    schemes = (
        spark.read.schema(schemas.REFERENCE_DATA_SCHEMA)
        .parquet(f"{source}/reference_data.parquet")
        .where(col("ref_type") == "scheme")
        .select(col("ref_id").alias("scheme_id"), col("code").alias("scheme_code"))
    )

    is_outbound = (col("record_type") == "instruction") & col("status").isin(
        "sent", "settled"
    )
    is_inbound = (col("record_type") == "receipt") & col("status").isin(
        "received", "applied"
    )
    return (
        payments.where(is_outbound | is_inbound)
        .groupBy("scheme_id", to_date("payment_ts").alias("flow_date"), "currency")
        .agg(
            count_if(is_outbound).alias("out_count"),
            F.sum(when(is_outbound, col("amount")).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("out_amount"),
            count_if(is_inbound).alias("in_count"),
            F.sum(when(is_inbound, col("amount")).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("in_amount"),
        )
        .join(schemes, "scheme_id", "left")
        .select(
            "scheme_id",
            "flow_date",
            "currency",
            "scheme_code",
            "out_count",
            "out_amount",
            "in_count",
            "in_amount",
        )
        .withColumn(
            "net_amount", (col("in_amount") - col("out_amount")).cast(MONEY_TYPE)
        )
    )


def scheme_settlement(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report settlement times and counts of stuck and over-limit instructions per scheme and month.

    Metrics are a snapshot at ``as_of``; an instruction that settled after that date counts as in flight.
    Scheme limits are in GBP, so only GBP instructions are checked against them.
    """
    payments = spark.read.schema(schemas.PAYMENTS_SCHEMA).parquet(
        f"{source}/payments.parquet"
    )
    schemes = (
        spark.read.schema(schemas.REFERENCE_DATA_SCHEMA)
        .parquet(f"{source}/reference_data.parquet")
        .where(col("ref_type") == "scheme")
        .select(
            col("ref_id").alias("scheme_id"),
            col("code").alias("scheme_code"),
            "max_amount",
        )
    )

    payment_date = to_date("payment_ts")
    status = col("status")
    settled_after_cutoff = (status == "settled") & coalesce(
        col("settlement_date") > as_of, lit(False)
    )
    is_settled = (status == "settled") & ~settled_after_cutoff
    days_to_settle = when(is_settled, datediff("settlement_date", payment_date))
    is_in_flight = status.isin("pending", "processing") | settled_after_cutoff
    is_stuck = is_in_flight & (datediff(lit(as_of), payment_date) > STUCK_AFTER_DAYS)
    is_over_limit = (col("currency") == REPORTING_CURRENCY) & (
        col("amount") > col("max_amount")
    )
    return (
        payments.where((col("record_type") == "instruction") & (payment_date <= as_of))
        .join(schemes, "scheme_id", "left")
        .groupBy(
            "scheme_id",
            trunc(payment_date, "month").alias("report_month"),
            "scheme_code",
        )
        .agg(
            count("*").alias("instructions"),
            count_if(is_settled).alias("settled"),
            avg(days_to_settle).alias("avg_days_to_settle"),
            F.max(days_to_settle).alias("max_days_to_settle"),
            count_if(is_stuck).alias("stuck"),
            count_if(is_over_limit).alias("over_limit"),
        )
    )


def mandate_schedule(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
    first_day: date = HISTORY_START,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Write the next collection date and missed collections for each standing order and direct debit.

    Payments are due at whole-period offsets from the start date, up to the end date and while the mandate is
    active. A payment is missed if nothing was collected within the grace period. Only due dates from ``first_day``
    whose grace period has ended by ``as_of`` are checked, so array sizes are bounded by the date range.
    """
    target = target or new_scratch_path(spark)
    mandates = spark.read.schema(schemas.MANDATES_SCHEMA).parquet(
        f"{source}/payment_mandates.parquet"
    )
    collection_dates = (
        spark.read.schema(schemas.COLLECTIONS_SCHEMA)
        .parquet(f"{source}/mandate_collections.parquet")
        .where(
            (col("status") == "collected")
            & col("collection_date").between(first_day, as_of)
        )
        .groupBy("mandate_id")
        .agg(collect_set("collection_date").alias("collected_on"))
    )

    start = col("start_date")
    frequency = col("frequency")
    period_days = coalesce(
        *(when(frequency == name, length) for name, length in PERIOD_DAYS.items())
    )
    period_months = coalesce(
        *(when(frequency == name, length) for name, length in PERIOD_MONTHS.items())
    )

    def count_periods_until(day: date) -> Column:
        """Count whole periods from the start date to ``day``, using calendar months and clamping at zero."""
        month_diff = (day.year - year(start)) * 12 + day.month - month(start)
        return greatest(
            coalesce(
                datediff(lit(day), start) / period_days, month_diff / period_months
            ).cast("int"),
            lit(0),
        )

    def is_due(day: Column) -> Column:
        is_active = (col("status") == "active") | (day < col("status_date"))
        return is_active & (day <= coalesce("end_date", day))

    def is_missed(due_date: Column) -> Column:
        return ~exists(
            coalesce("collected_on", array()),
            lambda day: datediff(day, due_date).between(0, grace_days),
        )

    periods = sequence(
        count_periods_until(min(first_day, as_of)), count_periods_until(as_of) + 1
    )
    candidate_dates = transform(
        periods,
        lambda n: coalesce(
            date_add(start, n * period_days), add_months(start, n * period_months)
        ),
    )
    dates_to_check = F.filter(
        "due_dates",
        lambda day: day.between(first_day, date_sub(lit(as_of), grace_days)),
    )
    schedule = (
        mandates.join(collection_dates, "mandate_id", "left")
        .withColumn("due_dates", F.filter(candidate_dates, is_due))
        .withColumn("missed_dates", F.filter(dates_to_check, is_missed))
        .select(
            "mandate_id",
            "mandate_type",
            "account_id",
            array_min(F.filter("due_dates", lambda day: day > as_of)).alias(
                "next_collection_date"
            ),
            size(dates_to_check).cast("bigint").alias("due_count"),
            "missed_dates",
            (size("missed_dates") * col("amount"))
            .cast(MONEY_TYPE)
            .alias("missed_amount"),
        )
    )
    schedule.write.mode("overwrite").parquet(f"{target}/mandate_schedule")
    return spark.read.parquet(f"{target}/mandate_schedule")


def failed_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every rejected instruction to ``payment_failures`` and summarise them by scheme and reason.

    A null ``resolution_status`` defaults to ``unresolved``.
    """
    target = target or new_scratch_path(spark)
    payments = spark.read.schema(schemas.PAYMENTS_SCHEMA).parquet(
        f"{source}/payments.parquet"
    )
    schemes = (
        spark.read.schema(schemas.REFERENCE_DATA_SCHEMA)
        .parquet(f"{source}/reference_data.parquet")
        .where(col("ref_type") == "scheme")
        .select(col("ref_id").alias("scheme_id"), col("code").alias("scheme_code"))
    )

    instructions = payments.where(col("record_type") == "instruction")
    group_keys = ["scheme_id", "currency", "failure_reason"]
    failures = (
        instructions.where(col("status") == "rejected")
        .fillna({"failure_reason": "unknown", "resolution_status": "unresolved"})
        .select(
            "payment_id",
            "account_id",
            "payment_ts",
            "amount",
            *group_keys,
            "resolution_status",
        )
    )
    failures.write.mode("overwrite").parquet(f"{target}/payment_failures")

    attempt_counts = instructions.groupBy("scheme_id", "currency").agg(
        count("*").alias("attempts")
    )
    failure_pct = (col("failure_count") * 100.0 / col("attempts")).alias("failure_pct")
    return (
        spark.read.parquet(f"{target}/payment_failures")
        .groupBy(group_keys)
        .agg(
            count("*").alias("failure_count"),
            F.sum("amount").cast(MONEY_TYPE).alias("original_amount"),
            count_if(col("resolution_status") == "unresolved").alias(
                "unresolved_count"
            ),
        )
        .join(attempt_counts, ["scheme_id", "currency"])
        .join(schemes, "scheme_id", "left")
        .select(
            *group_keys,
            "scheme_code",
            "failure_count",
            "original_amount",
            "unresolved_count",
            failure_pct,
        )
    )


def fx_convert_payments(spark: SparkSession, source: str) -> DataFrame:
    """Convert each payment to GBP at the latest rate as of its payment date, with nulls if no rate exists.

    Rates are not published at weekends, so a Sunday payment uses Friday's rate. Rates are forward-filled over each
    currency's distinct dates rather than over payments, so the window size is bounded by the date range. Most
    payments are already in GBP and bypass the join.
    """
    payments = (
        spark.read.schema(schemas.PAYMENTS_SCHEMA)
        .parquet(f"{source}/payments.parquet")
        .select("payment_id", "currency", "amount", to_date("payment_ts").alias("day"))
    )
    rates = (
        spark.read.schema(schemas.REFERENCE_DATA_SCHEMA)
        .parquet(f"{source}/reference_data.parquet")
        .where(col("ref_type") == "currency")
        .select(col("code").alias("currency"), inline("rates"))
        .where(col("rate_date").isNotNull() & (col("spot_rate") > 0))
        .groupBy("currency", "rate_date")
        .agg(F.max("spot_rate").alias("spot_rate"))
    )

    fx_payments = payments.where(col("currency") != REPORTING_CURRENCY)
    quotes = rates.select(
        "currency",
        col("rate_date").alias("day"),
        struct("rate_date", "spot_rate").alias("new"),
    )
    ffill_window = (
        Window.partitionBy("currency")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_rates = (
        quotes.unionByName(
            fx_payments.select("currency", "day").distinct(), allowMissingColumns=True
        )
        .withColumn("latest", last("new", ignorenulls=True).over(ffill_window))
        .where(col("new").isNull())
        .select("currency", "day", "latest.rate_date", "latest.spot_rate")
    )
    converted = fx_payments.join(
        effective_rates, ["currency", "day"], "left"
    ).withColumn("gbp_amount", (col("amount") / col("spot_rate")).cast(MONEY_TYPE))
    gbp_payments = payments.where(col("currency") == REPORTING_CURRENCY).withColumns(
        {
            "spot_rate": lit(1).cast("decimal(12,6)"),
            "gbp_amount": col("amount").cast(MONEY_TYPE),
        }
    )
    return converted.unionByName(gbp_payments, allowMissingColumns=True).select(
        "payment_id", "currency", "amount", "rate_date", "spot_rate", "gbp_amount"
    )


def payment_ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return reconciliation breaks by reference: unposted payments, postings with no payment, and amount mismatches.

    Both sides are unioned and aggregated rather than joined, so a heavily reused reference causes no join fan-out.
    """
    payments = (
        spark.read.schema(schemas.PAYMENTS_SCHEMA)
        .parquet(f"{source}/payments.parquet")
        .where(
            (col("currency") == REPORTING_CURRENCY)
            & col("status").isin("settled", "applied")
        )
        .select("reference", "payment_id", "amount")
    )
    journals = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .where(col("source_system") == "payments")
        .select("entry_id", "journal_id", "source_reference", "debit_amount")
        .distinct()
        .groupBy(col("source_reference").alias("reference"), "journal_id")
        .agg(F.sum("debit_amount").alias("posted"))
    )

    difference = (col("payment_amount") - col("ledger_amount")).cast(MONEY_TYPE)
    break_type = (
        when(col("journal_count") == 0, "not_posted")
        .when(col("payment_count") == 0, "no_payment")
        .when(F.abs(difference) > BALANCE_TOLERANCE, "amount_differs")
    )
    return (
        payments.unionByName(journals, allowMissingColumns=True)
        .where(col("reference").isNotNull())
        .groupBy("reference")
        .agg(
            count("payment_id").alias("payment_count"),
            F.sum("amount").cast(MONEY_TYPE).alias("payment_amount"),
            count("journal_id").alias("journal_count"),
            F.sum("posted").cast(MONEY_TYPE).alias("ledger_amount"),
        )
        .fillna(0, ["payment_amount", "ledger_amount"])
        .select(
            "reference",
            break_type.alias("break_type"),
            "payment_count",
            "payment_amount",
            "journal_count",
            "ledger_amount",
            difference.alias("difference"),
        )
        .where(col("break_type").isNotNull())
    )
