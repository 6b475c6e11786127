"""Conformed dimensions with one current row per customer, account, product, location and date.

Customers, accounts and products use ``xxhash64`` of their id as the surrogate key. The hash is bijective on a single
64-bit integer, so keys are collision-free and stable across loads without a key mapping table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofyear,
    desc,
    inline,
    lit,
    make_date,
    next_day,
    quarter,
    row_number,
    struct,
    substring_index,
    try_element_at,
    weekofyear,
    when,
    xxhash64,
)

from tallyhouse.functions.conventions import date_key, map_city_to_region, score_band
from tallyhouse.operators.clustering import write_clustered
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.sources import schemas
from tallyhouse.storage import list_committed_paths, new_scratch_path

# Sort order of the account dimension, so that a lookup by customer reads only one or two Parquet pages.
OWNER_SORT_COLUMNS = ["customer_id", "account_id"]

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# Months from the start of the calendar year to the start of the fiscal year (April).
FISCAL_OFFSET_MONTHS = 3

# Exceptions to the regular bank holiday rules, made by royal proclamation.
SPECIAL_BANK_HOLIDAYS = (
    date(2020, 5, 8),
    date(2022, 6, 2),
    date(2022, 6, 3),
    date(2022, 9, 19),
    date(2023, 5, 8),
)
CANCELLED_HOLIDAYS = (date(2020, 5, 4), date(2022, 5, 30))


def build_customer_dimension(
    customers: DataFrame, contacts: DataFrame, scores: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Build one row per customer, joined to their latest contact, current credit score and assessment.

    Each joined source is deduplicated first to prevent fan-out. Spark also applies the window limit within each
    task, so only a few rows are shuffled even for a customer with many records.
    """
    timestamp_window = Window.partitionBy("customer_id").orderBy(
        desc("record_ts"), desc("record_id")
    )
    date_window = Window.partitionBy("customer_id").orderBy(
        desc("record_date"), desc("record_id")
    )
    latest_contacts = (
        contacts.withColumn("recency", row_number().over(timestamp_window))
        .where(col("recency") == 1)
        .select(
            "customer_id",
            "preferred_channel",
            "relationship_manager",
            "assigned_branch",
        )
    )
    latest_scores = (
        scores.where(col("is_current"))
        .withColumn("recency", row_number().over(date_window))
        .where(col("recency") == 1)
        .select("customer_id", "score_value")
    )
    latest_assessments = (
        assessments.withColumn("recency", row_number().over(date_window))
        .where(col("recency") == 1)
        .select("customer_id", "pep_status")
    )
    primary_address = try_element_at(
        F.filter("addresses", lambda address: address["is_primary"]), lit(-1)
    )
    return (
        customers.withColumns(
            {"postcode": primary_address["postcode"], "city": primary_address["city"]}
        )
        .join(latest_contacts, "customer_id", "left")
        .join(latest_scores, "customer_id", "left")
        .join(latest_assessments, "customer_id", "left")
        .select(
            xxhash64("customer_id").alias("customer_key"),
            "customer_id",
            "customer_ref",
            "customer_type",
            "full_name",
            "date_of_birth",
            "email",
            "kyc_status",
            "risk_rating",
            "customer_segment",
            "postcode",
            "city",
            "preferred_channel",
            "relationship_manager",
            "assigned_branch",
            col("score_value").alias("credit_score_value"),
            score_band(col("score_value")).alias("credit_score_band"),
            coalesce("pep_status", lit(False)).alias("pep_status"),
            col("onboarded_date").alias("effective_from"),
            lit(None).cast("date").alias("effective_to"),
            lit(True).alias("is_current"),
            lit(["core_banking", "crm", "risk"]).alias("source_systems"),
        )
    )


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension, combining core banking, CRM and risk data into one row per customer."""
    target = target or new_scratch_path(spark)
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    crm = spark.read.schema(schemas.CRM_SCHEMA).parquet(f"{source}/crm_records.parquet")
    risk = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )

    dimension = build_customer_dimension(
        customers.where(
            col("extract_date") == customers.select(F.max("extract_date")).scalar()
        ),
        crm.where(col("record_type") == "contact"),
        risk.where(col("record_type") == "credit_score"),
        risk.where(col("record_type") == "assessment"),
    )
    dimension.write.mode("overwrite").parquet(f"{target}/dim_customer")
    return spark.read.parquet(f"{target}/dim_customer")


def build_product_dimension(ref_data: DataFrame) -> DataFrame:
    """Build one row per product in the reference data, including inactive products."""
    return ref_data.where(col("ref_type") == "product").select(
        xxhash64("ref_id").alias("product_key"),
        col("ref_id").alias("product_id"),
        col("code").alias("product_code"),
        col("name").alias("product_name"),
        col("category").alias("product_category"),
        "interest_rate",
        "is_active",
        col("ref_date").alias("launched_date"),
    )


def upsert_products(ref_data: DataFrame, target: str) -> DataFrame:
    """Upsert the products in ``ref_data`` into the stored dimension, recording each outcome in ``last_action``.

    Products missing from the source are retained because historical facts still reference them. The merge reads
    the table it overwrites, so the result is first staged as a snapshot next to it. A run interrupted during the
    overwrite recovers from that snapshot without losing retired products.
    """
    spark = ref_data.sparkSession
    table_path = f"{target}/dim_product"
    incoming = build_product_dimension(ref_data)
    snapshots = list_committed_paths(spark, f"{table_path}_merges/snapshot=*")
    existing = spark.read.schema(incoming.schema).parquet(
        *(list_committed_paths(spark, table_path) or snapshots[-1:])
    )

    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull() | before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )
    merged = (
        existing.select("product_id", struct(*incoming.columns).alias("before"))
        .join(
            incoming.select("product_id", struct(*incoming.columns).alias("after")),
            "product_id",
            "full",
        )
        .select(coalesce(after, before).alias("product"), action.alias("last_action"))
        .select("product.*", "last_action")
    )
    version = int(snapshots[-1].rpartition("=")[2]) + 1 if snapshots else 1
    merged.write.mode("overwrite").parquet(
        f"{table_path}_merges/snapshot={version:08d}"
    )
    spark.read.parquet(f"{table_path}_merges/snapshot={version:08d}").write.mode(
        "overwrite"
    ).parquet(table_path)
    return spark.read.parquet(table_path)


def dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the product dimension as SCD Type 1: insert new products, update changed ones and retain all keys."""
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    return upsert_products(ref_data, target or new_scratch_path(spark))


def build_account_dimension(accounts: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Build one row per account with a known product. Accounts without a matching customer are retained."""
    return accounts.join(build_product_dimension(ref_data), "product_id").select(
        xxhash64("account_id").alias("account_key"),
        "account_id",
        "customer_id",
        "account_number",
        "sort_code",
        "product_code",
        "product_name",
        "product_category",
        col("status").alias("account_status"),
        "currency",
        "credit_limit",
        "overdraft_limit",
        "opened_date",
        "closed_date",
        col("opened_date").alias("effective_from"),
        lit(None).cast("date").alias("effective_to"),
        lit(True).alias("is_current"),
    )


def dim_account(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the account dimension, with each account's product attributes."""
    target = target or new_scratch_path(spark)
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    write_clustered(
        build_account_dimension(accounts, ref_data),
        f"{target}/dim_account",
        OWNER_SORT_COLUMNS,
    )
    return spark.read.parquet(f"{target}/dim_account")


def account_context(spark: SparkSession, source: str) -> DataFrame:
    """Return the accounts open for transactions, with their eligibility for standing orders and direct debits.

    Accounts without a matching customer are retained and default to the personal customer type.
    """
    accounts = spark.read.schema(schemas.ACCOUNTS_SCHEMA).parquet(
        f"{source}/bank_accounts.parquet"
    )
    accounts = accounts.where(
        col("extract_date") == accounts.select(F.max("extract_date")).scalar()
    )
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )
    ref_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )

    supports_mandates = col("product_category").isin(
        "current_account", "business_current"
    )
    return (
        accounts.where(col("status").isin("active", "in_arrears"))
        .join(build_product_dimension(ref_data), "product_id")
        .join(customers.select("customer_id", "customer_type"), "customer_id", "left")
        .select(
            "account_id",
            "customer_id",
            "status",
            "product_category",
            coalesce("customer_type", lit("personal")).alias("customer_type"),
            col("customer_type").isNotNull().alias("customer_known"),
            coalesce((col("status") == "active") & supports_mandates, lit(False)).alias(
                "mandate_eligible"
            ),
        )
    )


def build_ledger_account_dimension(ref_data: DataFrame) -> DataFrame:
    """Return the classification of each code in the chart of accounts.

    Codes are deduplicated to their latest entry so that joins never duplicate a ledger line. The ledger is heavily
    skewed towards two codes, and Spark can apply skew join optimisation only if this side is reshuffled.
    """
    newest_first = Window.partitionBy("code").orderBy(desc("ref_id"))
    return (
        ref_data.where(col("ref_type") == "gl_account")
        .withColumn("recency", row_number().over(newest_first))
        .where(col("recency") == 1)
        .select("code", "category", "subcategory", "risk_weight")
        .withColumnsRenamed({"code": "account_code", "category": "account_type"})
        .hint("rebalance")
    )


def build_geography_dimension(customers: DataFrame) -> DataFrame:
    """Build one row per distinct combination of postcode area and city in the customer addresses."""
    region = col("region")
    locations = (
        customers.select(inline("addresses"))
        .where(col("postcode").isNotNull())
        .select(substring_index("postcode", " ", 1).alias("postcode_area"), "city")
        .distinct()
        .withColumn("region", map_city_to_region(col("city")))
        .withColumn(
            "country",
            when(region.isin("Scotland", "Wales"), region).otherwise("England"),
        )
    )
    return add_row_numbers(locations, ["postcode_area", "city"], "geo_key")


def dim_geography(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the geography dimension from the current customers' addresses."""
    target = target or new_scratch_path(spark)
    customers = spark.read.schema(schemas.CUSTOMERS_SCHEMA).parquet(
        f"{source}/bank_customers.parquet"
    )
    customers = customers.where(
        col("extract_date") == customers.select(F.max("extract_date")).scalar()
    )

    build_geography_dimension(customers).write.mode("overwrite").parquet(
        f"{target}/dim_geography"
    )
    return spark.read.parquet(f"{target}/dim_geography")


def compute_easter_sunday(year: Column) -> Column:
    """Return Easter Sunday, the first Sunday after the paschal full moon. The formula is valid from 1900 to 2199."""
    moon_offset = (19 * (year % 19) + 24) % 30
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), moon_offset - (moon_offset >= 28).cast("int")
    )
    return next_day(full_moon, "Sunday")


def is_bank_holiday(date_col: Column) -> Column:
    """Flag bank holidays in England and Wales. Weekend holidays are observed on the next non-holiday weekday."""
    month = F.month(date_col)
    day = dayofmonth(date_col)
    weekday = F.weekday(date_col)
    is_weekday, is_monday = weekday < 5, weekday == 0
    is_new_year = (month == 1) & (((day == 1) & is_weekday) | ((day <= 3) & is_monday))
    is_easter_holiday = datediff(
        date_col, compute_easter_sunday(F.year(date_col))
    ).isin(-2, 1)
    is_may_or_august_holiday = is_monday & (
        ((month == 5) & (day <= 7)) | (month.isin(5, 8) & (day >= 25))
    )
    is_christmas_holiday = (month == 12) & (
        (day.isin(25, 26) & is_weekday) | (day.isin(27, 28) & (weekday <= 1))
    )
    is_regular_holiday = (
        is_new_year
        | is_easter_holiday
        | is_may_or_august_holiday
        | is_christmas_holiday
    )
    return (is_regular_holiday & ~date_col.isin(*CANCELLED_HOLIDAYS)) | date_col.isin(
        *SPECIAL_BANK_HOLIDAYS
    )


def build_date_dimension(
    spark: SparkSession, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day. Weeks and weekdays follow ISO 8601, and the fiscal year runs from April to March."""
    day = col("full_date")
    fiscal_day = add_months(day, -FISCAL_OFFSET_MONTHS)
    is_month_end = day == F.last_day(day)
    days = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(first_day), col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        (F.weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        weekofyear(day).alias("week_of_year"),
        weekofyear(day).alias("iso_week"),
        F.month(day).alias("month_number"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "MMM").alias("month_short"),
        quarter(day).alias("quarter"),
        date_format(day, "QQQ").alias("quarter_name"),
        F.year(day).alias("year"),
        F.year(fiscal_day).alias("fiscal_year"),
        quarter(fiscal_day).alias("fiscal_quarter"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        is_bank_holiday(day).alias("is_bank_holiday"),
        is_month_end.alias("is_month_end"),
        (is_month_end & (F.month(day) % 3 == 0)).alias("is_quarter_end"),
        (is_month_end & (F.month(day) == 12)).alias("is_year_end"),
    )


def dim_date(
    spark: SparkSession,
    target: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Write the date dimension, with fiscal periods and bank holidays."""
    build_date_dimension(spark, first_day, last_day).write.mode("overwrite").parquet(
        f"{target}/dim_date"
    )
    return spark.read.parquet(f"{target}/dim_date")
