"""The thirteen churn drivers: features that can be shown to users as churn reasons."""

from typing import NamedTuple


class Driver(NamedTuple):
    """A feature, its display label, and the training-set quantile used as its healthy baseline."""

    feature: str
    label: str
    healthy_quantile: float
    higher_is_worse: bool


# In display order, which also breaks ties between equal contributions.
DRIVERS = (
    Driver("seat_utilisation", "Seats sitting unused", 0.75, False),
    Driver("feature_adoption", "Shallow product adoption", 0.75, False),
    Driver("login_trend_pct", "Usage trending down", 0.75, False),
    Driver("months_since_activity", "Gone quiet recently", 0.10, True),
    Driver("active_day_rate_3m", "Logs in rarely", 0.75, False),
    Driver("t90_tickets", "Heavy support load", 0.25, True),
    Driver("t90_high_sev", "Serious unresolved issues", 0.10, True),
    Driver("t90_avg_csat", "Unhappy with support", 0.75, False),
    Driver("t90_avg_resolution_h", "Slow ticket resolution", 0.25, True),
    Driver("late_payment_rate_180d", "Paying late", 0.10, True),
    Driver("p180_failed", "Failed payments", 0.10, True),
    Driver("discount_pct", "Price sensitive (deep discount)", 0.25, True),
    Driver("tenure_months", "Still early in lifecycle", 0.75, False),
)

DRIVER_FEATURES = tuple(driver.feature for driver in DRIVERS)
DRIVER_ORDERS = {
    feature: order for order, feature in enumerate(DRIVER_FEATURES, start=1)
}

# Drivers a discount can address. Their share of an account's risk is its price sensitivity.
PRICE_FEATURES = ("discount_pct", "late_payment_rate_180d", "p180_failed")
