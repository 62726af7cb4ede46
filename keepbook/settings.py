"""Default reporting dates and business assumptions for jobs."""

from datetime import date
from decimal import Decimal

# Jobs never read the system clock: the as-of date is a parameter that defaults to REPORTING_DATE.
REPORTING_DATE = date(2026, 6, 30)
TRAIN_DATE = date(2025, 9, 30)
VALID_DATE = date(2025, 12, 31)
SNAPSHOT_DATES = (TRAIN_DATE, VALID_DATE, REPORTING_DATE)

# An account is labelled as churned if it cancels within this many days.
HORIZON_DAYS = 90

# Accounts with at least this 90-day churn probability are "at risk".
AT_RISK_THRESHOLD = Decimal("0.15")

# Fraction of revenue remaining after hosting and support costs.
GROSS_MARGIN = Decimal("0.78")

SEED = 42
