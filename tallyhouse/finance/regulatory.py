"""Treasury and regulatory reporting: liquidity, interbank deals, capital, returns and filing deadlines.

Transactions are pre-aggregated by the first report date they affect, and only those aggregates are rolled forward,
so the workload does not multiply with the number of dates.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    rank,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyhouse.defaults import (
    DAYS_IN_YEAR,
    HISTORY_START,
    REPORT_DATE,
    REPORTING_CURRENCY,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import MONEY_TYPE, RATIO_TYPE
from tallyhouse.storage import new_scratch_path
from tallyhouse.warehouse.dimensions import (
    build_ledger_account_dimension,
    build_product_dimension,
)
from tallyhouse.warehouse.facts import compute_balance_intervals

# Stress haircut per asset class, as a percentage of market value. Unlisted classes have no haircut.
HAIRCUTS = {"level_2a_hqla": Decimal(15), "level_2b_hqla": Decimal(50)}
DEPOSIT_RUN_OFF_RATE = Decimal("0.10")
FACILITY_DRAWDOWN_RATE = Decimal("0.05")
STRESS_DAYS = 30
MINIMUM_COVERAGE = 100
# Sentinel coverage ratio reported when inflows cover all outflows.
UNLIMITED_COVERAGE = 999

# Interbank deals settle two calendar days after the trade.
SETTLEMENT_DAYS = 2
# The first day of each maturity band: overnight, a week, a month, three months, six months, a year, and longer.
MATURITY_BANDS = (1, 2, 8, 31, 91, 181, 366)

# Day of the month on which capital is measured, and the number of months of history in the mart.
MEASUREMENT_DAY = 28
CAPITAL_HISTORY_MONTHS = 6

# The ledger holds only CET1 capital and credit exposure. The other tiers are fixed shares of CET1,
# and the three risk types are fixed shares of total risk-weighted assets (RWA).
ADDITIONAL_TIER1_SHARE = Decimal("0.05")
TIER2_SHARE = Decimal("0.10")
CREDIT_RISK_SHARE = Decimal("0.85")
MARKET_RISK_SHARE = Decimal("0.05")
OPERATIONAL_RISK_SHARE = Decimal("0.10")

# Default risk weight for asset accounts and the regulatory minimum ratios, all in percent.
DEFAULT_RISK_WEIGHT = Decimal(100)
MINIMUM_CET1_RATIO = Decimal("4.5")
MINIMUM_TOTAL_RATIO = Decimal(8)

# Large exposure threshold (inclusive), as a share of tier 1 capital.
LARGE_EXPOSURE_SHARE = Decimal("0.1")

QUARTER_ENDS = (date(2024, 9, 30), date(2024, 12, 31))


def apply_haircuts(holdings: DataFrame, haircuts: Mapping[str, Decimal]) -> DataFrame:
    """Add ``haircut_pct`` and ``adjusted_value``, rounded to whole pence. Null holding values are treated as zero."""
    haircut_cases = [
        when(col("asset_class") == asset_class, pct)
        for asset_class, pct in haircuts.items()
    ]
    haircut_factor = (100 - col("haircut_pct")) * Decimal("0.01")
    return (
        holdings.fillna(0, ["nominal_value", "market_value"])
        .withColumn(
            "haircut_pct", coalesce(*haircut_cases, lit(0)).cast("decimal(5,2)")
        )
        .withColumn(
            "adjusted_value", (col("market_value") * haircut_factor).cast(MONEY_TYPE)
        )
    )


def liquidity_haircut(
    spark: SparkSession, source: str, haircuts: Mapping[str, Decimal] = HAIRCUTS
) -> DataFrame:
    """Aggregate the liquidity pool by date and asset class, before and after haircuts."""
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
    )
    return (
        apply_haircuts(treasury.where(col("record_type") == "liquidity"), haircuts)
        .groupBy(col("record_date").alias("report_date"), "asset_class", "haircut_pct")
        .agg(
            count("*").alias("holdings"),
            F.sum("nominal_value").cast(MONEY_TYPE).alias("nominal_value"),
            F.sum("market_value").cast(MONEY_TYPE).alias("market_value"),
            F.sum("adjusted_value").cast(MONEY_TYPE).alias("adjusted_value"),
        )
    )


def compute_deposits_by_date(
    accounts: DataFrame, transactions: DataFrame, dates: list[date]
) -> DataFrame:
    """Return ``deposits``, the sum of positive account balances, for each ``report_date`` in the sorted ``dates``.

    An account contributes only the delta in its positive balance, and only on dates by which its balance has
    changed. The workload therefore scales with the number of transactions, not with accounts times dates.
    """
    # Map each day up to the last report date to the first report date it affects. At most one row per calendar day.
    valuations = accounts.sparkSession.createDataFrame(
        pa.table({"since": pa.array(dates, pa.date32())})
    )
    date_window = Window.orderBy("since")
    first_date = lit(min(dates, default=None)).cast("date")
    period_start = coalesce(date_add(lag("since").over(date_window), 1), "since")
    periods = valuations.withColumn("start", period_start).withColumn(
        "day", explode(sequence("start", "since"))
    )
    deltas = (
        transactions.join(periods, greatest("txn_date", first_date) == col("day"))
        .select("account_id", "since", "amount", lit(False).alias("is_known"))
        .union(accounts.select("account_id", first_date, "opening_balance", lit(True)))
        .groupBy("account_id", "since")
        .agg(
            F.sum("amount").cast(MONEY_TYPE).alias("change"),
            bool_or("is_known").alias("is_known"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("since")
    balance, zero = col("balance"), lit(0)
    return (
        deltas.withColumns(
            {
                "balance": F.sum("change").over(account_window),
                "is_known": F.max("is_known").over(account_window),
            }
        )
        .where(col("is_known"))
        .groupBy("since")
        .agg(
            F.sum(
                greatest(balance, zero) - greatest(balance - col("change"), zero)
            ).alias("growth")
        )
        .join(valuations, "since", "right")
        .select(
            col("since").alias("report_date"),
            F.sum("growth").over(date_window).cast(MONEY_TYPE).alias("deposits"),
        )
    )


def get_valuation_dates(treasury: DataFrame) -> list[date]:
    """Return the sorted valuation dates of the liquid holdings. Collects at most one row per calendar day."""
    valuations = (
        treasury.where(col("record_type") == "liquidity")
        .select("record_date")
        .distinct()
    )
    return sorted(row.record_date for row in valuations.collect())


def compute_liquidity_coverage(
    treasury: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    haircuts: Mapping[str, Decimal] = HAIRCUTS,
    run_off: Decimal = DEPOSIT_RUN_OFF_RATE,
) -> DataFrame:
    """Compute the liquidity coverage ratio (LCR) per valuation date. Expects completed ``transactions`` only."""
    deposits = compute_deposits_by_date(
        accounts, transactions, get_valuation_dates(treasury)
    )
    return compute_coverage_from_deposits(treasury, deposits, haircuts, run_off)


def compute_coverage_from_deposits(
    treasury: DataFrame,
    deposits: DataFrame,
    haircuts: Mapping[str, Decimal] = HAIRCUTS,
    run_off: Decimal = DEPOSIT_RUN_OFF_RATE,
) -> DataFrame:
    """Compute the LCR per valuation date from ``deposits``, as returned by ``compute_deposits_by_date``."""
    holdings = apply_haircuts(
        treasury.where(col("record_type") == "liquidity"), haircuts
    )
    asset_class = col("asset_class")
    value = col("adjusted_value")
    assets = holdings.groupBy(col("record_date").alias("report_date")).agg(
        F.sum(when(asset_class.isin("cash_central_bank", "level_1_hqla"), value))
        .cast(MONEY_TYPE)
        .alias("hqla_level1"),
        F.sum(when(asset_class == "level_2a_hqla", value))
        .cast(MONEY_TYPE)
        .alias("hqla_level2a"),
        F.sum(when(asset_class == "level_2b_hqla", value))
        .cast(MONEY_TYPE)
        .alias("hqla_level2b"),
        F.sum(value).cast(MONEY_TYPE).alias("total_hqla"),
    )
    direction = col("direction")
    principal = col("principal_amount")
    interbank_flows = (
        treasury.where(col("record_type") == "interbank")
        .groupBy("record_date", date_add("record_date", "term_days").alias("maturity"))
        .agg(
            F.sum(when(direction == "borrow", principal)).alias("repayable"),
            F.sum(when(direction == "lend", principal)).alias("receivable"),
        )
        .withColumn("days_ahead", explode(sequence(lit(1), lit(STRESS_DAYS))))
        .withColumn("report_date", date_sub("maturity", "days_ahead"))
        .where(col("record_date") <= col("report_date"))
        .groupBy("report_date")
        .agg(
            F.sum("repayable").cast(MONEY_TYPE).alias("repayable"),
            F.sum("receivable").cast(MONEY_TYPE).alias("total_inflows"),
        )
    )
    net_outflows = col("net_outflows")
    ratio = when(net_outflows > 0, col("total_hqla") * 100 / net_outflows).otherwise(
        UNLIMITED_COVERAGE
    )
    return (
        assets.join(deposits, "report_date", "left")
        .join(interbank_flows, "report_date", "left")
        .fillna(0)
        .withColumn(
            "total_outflows",
            (col("deposits") * run_off + col("repayable")).cast(MONEY_TYPE),
        )
        .select(*assets.columns, "total_outflows", "total_inflows")
        .withColumn(
            "net_outflows",
            (col("total_outflows") - col("total_inflows")).cast(MONEY_TYPE),
        )
        .withColumn("lcr_ratio", ratio.cast(RATIO_TYPE))
        .withColumn("is_compliant", col("lcr_ratio") >= MINIMUM_COVERAGE)
    )


def rpt_liquidity_coverage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    haircuts: Mapping[str, Decimal] = HAIRCUTS,
    run_off: Decimal = DEPOSIT_RUN_OFF_RATE,
) -> DataFrame:
    """Write the liquidity mart: liquid assets after haircuts against net outflows over a 30-day stress period.

    Outflows are the ``run_off`` share of deposits plus maturing interbank borrowing.
    """
    target = target or new_scratch_path(spark)
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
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

    mart = compute_liquidity_coverage(
        treasury, accounts, transactions, haircuts, run_off
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_liquidity_coverage")
    return spark.read.parquet(f"{target}/rpt_liquidity_coverage")


def rpt_liquidity_outflows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
    retail_rate: Decimal = DEPOSIT_RUN_OFF_RATE,
    wholesale_rate: Decimal = DEPOSIT_RUN_OFF_RATE,
    facility_rate: Decimal = FACILITY_DRAWDOWN_RATE,
    other_rate: Decimal = DEPOSIT_RUN_OFF_RATE,
) -> DataFrame:
    """Write the 30-day stressed outflows for each day: retail, wholesale, committed facilities and other.

    Deposits run off at the rate for the customer type, and undrawn limits of active accounts are drawn down at
    ``facility_rate``. Maturing interbank borrowing is a wholesale outflow, and maturing lending is an inflow.

    Each balance and deal applies over a date interval. Its amount is added on the start date and subtracted after
    the end date, so one running sum gives all daily totals and the workload does not scale with accounts times days.
    """
    target = target or new_scratch_path(spark)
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
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
    )
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where(col("status") == "completed")
        .select("txn_id", "account_id", "txn_date", "amount")
        .distinct()
    )

    balance = col("ledger_balance")
    zero = lit(0)
    customer_type = col("customer_type")
    undrawn = (
        coalesce("credit_limit", zero)
        + coalesce("overdraft_limit", zero)
        + least(balance, zero)
    )
    deposit = struct(
        when(customer_type.isin("personal", "business"), customer_type)
        .otherwise("other")
        .alias("kind"),
        col("since").alias("start"),
        balance.alias("amount"),
    )
    facility = struct(
        lit("undrawn").alias("kind"),
        greatest("since", "opened_date").alias("start"),
        when(col("status") == "active", undrawn).cast(MONEY_TYPE).alias("amount"),
    )
    positions = (
        compute_balance_intervals(accounts, transactions, first_day, last_day)
        .join(
            accounts.join(
                customers.select("customer_id", customer_type), "customer_id", "left"
            ),
            "account_id",
        )
        .select(inline(array(deposit, facility)), col("until").alias("end"))
        .where(col("amount") > 0)
    )
    maturity = date_add("record_date", "term_days")
    deals = treasury.where(
        (col("record_type") == "interbank") & col("direction").isin("lend", "borrow")
    ).select(
        col("direction").alias("kind"),
        greatest("record_date", date_sub(maturity, STRESS_DAYS), lit(first_day)).alias(
            "start"
        ),
        col("principal_amount").alias("amount"),
        date_sub(maturity, 1).alias("end"),
    )

    kinds = ["personal", "business", "other", "undrawn", "borrow", "lend"]
    start_delta = struct(
        col("start").alias("report_date"), col("amount").alias("change")
    )
    end_delta = struct(
        date_add("end", 1).alias("report_date"), (-col("amount")).alias("change")
    )
    deltas = (
        positions.unionByName(deals)
        .where(col("start") <= col("end"))
        .select("kind", inline(array(start_delta, end_delta)))
        .groupBy("report_date")
        .pivot("kind", kinds)
        .sum("change")
    )
    calendar = spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("report_date")
    )
    running_totals = {
        kind: coalesce(F.sum(kind).over(Window.orderBy("report_date")), zero).cast(
            MONEY_TYPE
        )
        for kind in kinds
    }
    outflows = {
        "retail_deposits_outflow": running_totals["personal"] * retail_rate,
        "wholesale_funding_outflow": running_totals["business"] * wholesale_rate
        + running_totals["borrow"],
        "committed_facilities_outflow": running_totals["undrawn"] * facility_rate,
        "other_outflows": running_totals["other"] * other_rate,
    }
    mart = (
        calendar.join(deltas, "report_date", "left")
        .withColumns(
            {name: amount.cast(MONEY_TYPE) for name, amount in outflows.items()}
        )
        .withColumn("total_outflows", sum(map(col, outflows)).cast(MONEY_TYPE))
        .withColumn("wholesale_inflows", running_totals["lend"])
        .withColumn(
            "net_outflows",
            (col("total_outflows") - col("wholesale_inflows")).cast(MONEY_TYPE),
        )
        .drop(*kinds)
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_liquidity_outflows")
    return spark.read.parquet(f"{target}/rpt_liquidity_outflows")


def interbank_accrual(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Derive each interbank deal's settlement and maturity dates and the interest accrued up to ``as_of``."""
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
    )

    settlement = date_add("record_date", SETTLEMENT_DAYS)
    maturity = date_add("record_date", "term_days")
    accrued_days = when(
        maturity.isNotNull(),
        greatest(datediff(least(maturity, lit(as_of)), settlement), lit(0)),
    )
    # The cast preserves enough decimal scale in the division for the result to be rounded only once.
    interest_numerator = (
        col("principal_amount") * col("interest_rate") * accrued_days
    ).cast("decimal(30,8)")
    return treasury.where(col("record_type") == "interbank").select(
        "record_id",
        "direction",
        "principal_amount",
        settlement.alias("settlement_date"),
        maturity.alias("maturity_date"),
        accrued_days.alias("accrued_days"),
        (interest_numerator / DAYS_IN_YEAR).cast(MONEY_TYPE).alias("accrued_interest"),
    )


def interbank_maturity_ladder(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate the interbank deals outstanding on ``as_of`` by currency and maturity band.

    ``net_inflow`` is maturing lending minus maturing borrowing. Where its running total, ``cumulative_gap``,
    is negative, the bank needs new funding by the end of that band. Defaulted lending is excluded as unrecoverable.
    """
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
    )

    direction = col("direction")
    principal = col("principal_amount")
    days_to_maturity = datediff(date_add("record_date", "term_days"), lit(as_of))
    band = greatest(
        *(
            when(days_to_maturity >= first_day, first_day)
            for first_day in MATURITY_BANDS
        )
    )
    currency_window = Window.partitionBy("currency").orderBy("from_day")
    return (
        treasury.where(
            (col("record_type") == "interbank")
            & (col("record_date") <= as_of)
            & (days_to_maturity > 0)
        )
        .where(~(direction.eqNullSafe("lend") & col("status").eqNullSafe("defaulted")))
        .groupBy("currency", band.alias("from_day"))
        .agg(
            count("*").alias("deals"),
            F.sum(when(direction == "lend", principal)).cast(MONEY_TYPE).alias("lent"),
            F.sum(when(direction == "borrow", principal))
            .cast(MONEY_TYPE)
            .alias("borrowed"),
        )
        .fillna(0, ["lent", "borrowed"])
        .withColumn("net_inflow", (col("lent") - col("borrowed")).cast(MONEY_TYPE))
        .withColumn(
            "cumulative_gap", F.sum("net_inflow").over(currency_window).cast(MONEY_TYPE)
        )
    )


def get_capital_dates(as_of: date) -> list[date]:
    """Return the most recent capital measurement dates on or before ``as_of``, oldest first."""
    last_month = (
        as_of.year * 12 + as_of.month - (1 if as_of.day >= MEASUREMENT_DAY else 2)
    )
    months = range(last_month - CAPITAL_HISTORY_MONTHS + 1, last_month + 1)
    return [date(month // 12, month % 12 + 1, MEASUREMENT_DAY) for month in months]


def compute_ledger_balances(
    ledger_entries: DataFrame, chart_of_accounts: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the ``balance`` (debits minus credits) and classification of each account code per ``report_date``."""
    return (
        ledger_entries.groupBy("account_code", "entry_date")
        .agg(F.sum(col("debit_amount") - col("credit_amount")).alias("change"))
        .withColumn("report_date", explode(lit(sorted(set(dates)))))
        .where(col("report_date") >= col("entry_date"))
        .groupBy("report_date", "account_code")
        .agg(F.sum("change").cast(MONEY_TYPE).alias("balance"))
        .join(chart_of_accounts, "account_code", "left")
    )


def compute_capital_adequacy(balances: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute capital, RWA and ratios per date from ``balances``, as returned by ``compute_ledger_balances``.

    Only the output is rounded. Spark reduces the scale to as low as six when dividing high-precision decimals, and
    double rounding can change the last digit, so operands are cast to their actual scale before division.
    """
    balance = col("balance")
    is_asset = col("account_type") == "asset"
    weighted_balance = (
        balance * coalesce("risk_weight", lit(DEFAULT_RISK_WEIGHT)) * Decimal("0.01")
    )
    totals = balances.groupBy("report_date").agg(
        F.sum(when(col("account_type") == "equity", -balance))
        .cast(MONEY_TYPE)
        .alias("cet1"),
        F.sum(when(is_asset, balance)).cast(MONEY_TYPE).alias("assets"),
        F.sum(when(is_asset, weighted_balance))
        .cast("decimal(24,6)")
        .alias("credit_risk"),
    )
    cet1 = col("cet1")
    assets = col("assets")
    credit_rwa = col("credit_risk")
    tier1 = cet1 * (1 + ADDITIONAL_TIER1_SHARE)
    total_capital = cet1 * (1 + ADDITIONAL_TIER1_SHARE + TIER2_SHARE)

    def allocate_rwa(share: Decimal) -> Column:
        return ((credit_rwa * share).cast("decimal(26,8)") / CREDIT_RISK_SHARE).cast(
            MONEY_TYPE
        )

    # Each numerator is the ratio in percent times credit RWA, so the minimums can be checked without division.
    cet1_numerator = (cet1 * (CREDIT_RISK_SHARE * 100)).cast("decimal(24,6)")
    total_numerator = (total_capital * (CREDIT_RISK_SHARE * 100)).cast("decimal(24,6)")
    meets_minimums = (cet1_numerator >= credit_rwa * MINIMUM_CET1_RATIO) & (
        total_numerator >= credit_rwa * MINIMUM_TOTAL_RATIO
    )
    return (
        balances.sparkSession.createDataFrame(
            pa.table({"report_date": sorted(set(dates))})
        )
        .join(totals, "report_date", "left")
        .fillna(0)
        .select(
            "report_date",
            cet1.alias("cet1_capital"),
            (cet1 * ADDITIONAL_TIER1_SHARE).cast(MONEY_TYPE).alias("at1_capital"),
            (cet1 * TIER2_SHARE).cast(MONEY_TYPE).alias("tier2_capital"),
            total_capital.cast(MONEY_TYPE).alias("total_capital"),
            credit_rwa.cast(MONEY_TYPE).alias("rwa_credit"),
            allocate_rwa(MARKET_RISK_SHARE).alias("rwa_market"),
            allocate_rwa(OPERATIONAL_RISK_SHARE).alias("rwa_operational"),
            allocate_rwa(Decimal(1)).alias("total_rwa"),
            when(credit_rwa > 0, cet1_numerator / credit_rwa)
            .cast(RATIO_TYPE)
            .alias("cet1_ratio"),
            when(credit_rwa > 0, total_numerator / credit_rwa)
            .cast(RATIO_TYPE)
            .alias("total_capital_ratio"),
            when(assets > 0, (tier1 * 100).cast("decimal(24,6)") / assets)
            .cast(RATIO_TYPE)
            .alias("leverage_ratio"),
            ((credit_rwa > 0) & meets_minimums).alias("is_compliant"),
        )
    )


def rpt_regulatory_capital(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write the capital mart: capital tiers, risk-weighted assets and the ratios against their minimums."""
    target = target or new_scratch_path(spark)
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    ledger_entries = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .select(
            "entry_id", "entry_date", "account_code", "debit_amount", "credit_amount"
        )
        .distinct()
    )

    dates = get_capital_dates(as_of)
    mart = compute_capital_adequacy(
        compute_ledger_balances(
            ledger_entries, build_ledger_account_dimension(reference_data), dates
        ),
        dates,
    )
    mart.write.mode("overwrite").parquet(f"{target}/rpt_regulatory_capital")
    return spark.read.parquet(f"{target}/rpt_regulatory_capital")


def compute_customer_exposure(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    capital: Decimal,
    large_share: Decimal,
) -> DataFrame:
    """Compute the exposure per customer. Expects completed ``transactions`` up to the report date.

    Balances are not netted across accounts, and the undrawn amount is floored at zero when a limit is exceeded.
    """
    zero, exposure = lit(0), col("exposure")
    balance = col("opening_balance") + coalesce("moved", zero)
    headroom = (
        coalesce("credit_limit", zero)
        + coalesce("overdraft_limit", zero)
        + least(balance, zero)
    )
    undrawn = when(col("status") == "active", greatest(headroom, zero))
    positions = (
        accounts.join(
            transactions.groupBy("account_id").agg(F.sum("amount").alias("moved")),
            "account_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            F.sum(greatest(balance, zero))
            .cast(MONEY_TYPE)
            .alias("total_credit_balance"),
            F.sum(greatest(-balance, zero))
            .cast(MONEY_TYPE)
            .alias("total_debit_balance"),
            F.sum(undrawn).cast(MONEY_TYPE).alias("undrawn_amount"),
        )
    )
    return (
        customers.select("customer_id")
        .join(positions, "customer_id", "left")
        .fillna(0)
        .withColumn(
            "exposure",
            (col("total_debit_balance") + col("undrawn_amount")).cast(MONEY_TYPE),
        )
        .withColumn(
            "capital_pct",
            try_divide((exposure * 100).cast("double"), lit(float(max(capital, 0)))),
        )
        .withColumn("is_large", (exposure > 0) & (exposure >= capital * large_share))
    )


def rpt_customer_exposure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    report_date: date = REPORT_DATE,
    large_share: Decimal = LARGE_EXPOSURE_SHARE,
) -> DataFrame:
    """Write the exposure mart: each customer's balances, undrawn limits and exposure relative to the bank's capital.

    Exposure is debit balances plus undrawn limits. It is flagged as large when it reaches ``large_share`` of the
    latest tier 1 capital measured on or before the report date.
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
    transactions = (
        spark.read.schema(schemas.TRANSACTIONS_SCHEMA)
        .parquet(f"{source}/bank_transactions.parquet")
        .where((col("status") == "completed") & (col("txn_date") <= report_date))
        .select("txn_id", "account_id", "amount")
        .distinct()
    )

    latest_tier1 = max_by(col("cet1_capital") + col("at1_capital"), "report_date")
    capital = (
        rpt_regulatory_capital(spark, source, as_of=report_date)
        .agg(latest_tier1)
        .first()[0]
    )
    matched_accounts = accounts.join(
        build_product_dimension(reference_data), "product_id", "left_semi"
    )
    mart = compute_customer_exposure(
        customers, matched_accounts, transactions, capital, large_share
    )
    output_path = f"{target}/rpt_customer_exposure"
    mart.withColumn("report_date", lit(report_date)).write.mode("overwrite").parquet(
        output_path
    )
    return spark.read.parquet(output_path).drop("report_date")


def regulatory_returns_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period_ends: Sequence[date] = QUARTER_ENDS,
) -> DataFrame:
    """Write the prudential (COREP), financial (FINREP) and liquidity (LCR) returns for each period.

    The result is a long-format table of period-end values by return, period, section and line.
    """
    target = target or new_scratch_path(spark)
    risk = spark.read.schema(schemas.RISK_SCHEMA).parquet(
        f"{source}/risk_records.parquet"
    )
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
    )
    reference_data = spark.read.schema(schemas.REFERENCE_DATA_SCHEMA).parquet(
        f"{source}/reference_data.parquet"
    )
    ledger_entries = (
        spark.read.schema(schemas.LEDGER_SCHEMA)
        .parquet(f"{source}/gl_entries.parquet")
        .select(
            "entry_id", "entry_date", "account_code", "debit_amount", "credit_amount"
        )
        .distinct()
    )
    period_ends = sorted(set(period_ends))
    balances = compute_ledger_balances(
        ledger_entries, build_ledger_account_dimension(reference_data), period_ends
    )

    own_funds = (
        compute_capital_adequacy(balances, period_ends)
        .drop("is_compliant")
        .unpivot("report_date", None, "line", "value")
        .withColumns({"return_code": lit("COREP"), "section": lit("own_funds")})
        .withColumn(
            "unit",
            when(col("line").endswith("_ratio"), "percent").otherwise(
                REPORTING_CURRENCY
            ),
        )
    )

    # Count customers by the risk level of their latest assessment as of the period end.
    recency_window = Window.partitionBy("report_date", "customer_id").orderBy(
        desc("record_date"), desc("record_id")
    )
    customer_risk = (
        risk.where(col("record_type") == "assessment")
        .withColumn("report_date", explode(lit(period_ends)))
        .where(col("record_date") <= col("report_date"))
        .withColumn("recency", row_number().over(recency_window))
        .where(col("recency") == 1)
        .groupBy("report_date", coalesce("overall_risk", lit("unrated")).alias("line"))
        .agg(count("*").alias("value"))
        .withColumns(
            {
                "return_code": lit("COREP"),
                "section": lit("customer_risk"),
                "unit": lit("customers"),
            }
        )
    )

    # Balance sheet and cumulative profit and loss. The sign is flipped for accounts with a normal credit balance.
    is_credit_normal = col("account_type").isin("liability", "equity", "revenue")
    financials = (
        balances.fillna({"account_type": "unclassified", "subcategory": "general"})
        .groupBy(
            "report_date",
            col("account_type").alias("section"),
            col("subcategory").alias("line"),
        )
        .agg(
            F.sum(
                when(is_credit_normal, -col("balance")).otherwise(col("balance"))
            ).alias("value")
        )
        .withColumns({"return_code": lit("FINREP"), "unit": lit(REPORTING_CURRENCY)})
    )

    # Liquidity pool after haircuts, using the latest valuation as of the period end.
    liquid_assets = (
        apply_haircuts(treasury.where(col("record_type") == "liquidity"), HAIRCUTS)
        .groupBy(
            "record_date", coalesce("asset_class", lit("unclassified")).alias("line")
        )
        .agg(F.sum("adjusted_value").alias("value"))
        .withColumn("report_date", explode(lit(period_ends)))
        .where(col("record_date") <= col("report_date"))
        .withColumn(
            "recency",
            rank().over(Window.partitionBy("report_date").orderBy(desc("record_date"))),
        )
        .where(col("recency") == 1)
        .drop("record_date", "recency")
        .withColumns({"return_code": lit("LCR"), "section": lit("liquid_assets")})
        .withColumn("unit", lit(REPORTING_CURRENCY))
    )

    returns = (
        own_funds.unionByName(customer_risk)
        .unionByName(financials)
        .unionByName(liquid_assets)
        .withColumnRenamed("report_date", "period_end")
        .select(
            "return_code",
            "period_end",
            "section",
            "line",
            col("value").cast(RATIO_TYPE),
            "unit",
        )
    )
    returns.write.mode("overwrite").parquet(f"{target}/regulatory_returns")
    return spark.read.parquet(f"{target}/regulatory_returns")


def filing_timeliness(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count filings as on time, late, missing or not yet due, per regulator and frequency.

    A submission at any time on the deadline date is on time. Filings not yet due do not lower the on-time rate.
    """
    treasury = spark.read.schema(schemas.TREASURY_SCHEMA).parquet(
        f"{source}/treasury_records.parquet"
    )

    deadline = col("submission_deadline")
    days_late = datediff(to_date("actual_submission"), deadline)
    is_unsubmitted = col("actual_submission").isNull()
    return (
        treasury.where((col("record_type") == "filing") & deadline.isNotNull())
        .groupBy("regulator", "frequency")
        .agg(
            count("*").alias("filings"),
            count_if(days_late <= 0).alias("on_time"),
            count_if(days_late > 0).alias("late"),
            count_if(is_unsubmitted & (deadline < as_of)).alias("missing"),
            count_if(is_unsubmitted & (deadline >= as_of)).alias("not_due"),
            F.max(when(days_late > 0, days_late)).alias("max_days_late"),
        )
        .withColumn(
            "on_time_pct",
            try_divide(col("on_time") * 100.0, col("filings") - col("not_due")),
        )
    )
