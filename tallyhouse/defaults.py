"""Default job parameters. The dates correspond to the 2024 year-end run."""

from datetime import date, datetime
from decimal import Decimal

HISTORY_START = date(2024, 7, 1)
REPORT_DATE = date(2024, 12, 31)
BATCH_DATE = date(2025, 1, 1)
RUN_TIME = datetime(2025, 1, 1, 3, 30)

REPORTING_CURRENCY = "GBP"

# Interest accrues on an actual/365 basis.
DAYS_IN_YEAR = 365

# Amounts that differ by no more than this are treated as equal.
BALANCE_TOLERANCE = Decimal("0.01")

# An alert that scores above this marks its customer as high risk.
HIGH_RISK_SCORE = 70
