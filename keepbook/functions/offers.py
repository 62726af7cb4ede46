"""Cost-benefit model for retention discounts.

Most accounts that get a discount would have stayed anyway, so an offer only earns margin on the
reduction in churn risk, while the discount cost applies to every retained account.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    rint,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from keepbook.functions.lookups import map_lookup
from keepbook.functions.numbers import ColumnOrName, as_column, clip

# Staff cost of one retention attempt, by segment.
OUTREACH_COST = {"SMB": 800, "Mid-Market": 2500, "Enterprise": 8000}
DEFAULT_OUTREACH_COST = 1500

# Assumed response curve: any discount gives a baseline goodwill uplift, price-sensitive accounts
# respond more, and larger discounts have diminishing returns.
GOODWILL_UPLIFT = 0.2
PRICE_UPLIFT = 0.55
RESPONSE_CURVATURE = 8.0

# Allowed discount range, and the number of iterations in the break-even search.
MIN_DISCOUNT = 0.005
MAX_DISCOUNT = 0.6
BREAKEVEN_BISECTION_STEPS = 30


def outreach_cost(
    segment: ColumnOrName, default: float = DEFAULT_OUTREACH_COST
) -> Column:
    """Return the fixed cost of making an offer to an account in this segment."""
    return coalesce(map_lookup(segment, OUTREACH_COST), lit(default)).cast("double")


def uplift_ceiling(price_sensitivity: ColumnOrName) -> Column:
    """Return the maximum fraction of an account's churn risk that a discount can remove."""
    return GOODWILL_UPLIFT + PRICE_UPLIFT * clip(
        as_column(price_sensitivity).cast("double"), 0, 1
    )


def discount_response_fraction(discount: Column) -> Column:
    """Return the share of the uplift ceiling achieved by ``discount``, given as a fraction."""
    clipped_discount = least(greatest(discount, lit(0.0)), lit(MAX_DISCOUNT))
    return 1 - exp(-RESPONSE_CURVATURE * clipped_discount)


def round_money(amount: Column) -> Column:
    """Round an amount to an integer using half-even rounding."""
    return rint(amount).cast("bigint")


def rounded_amounts(revenue_saved: Column, cost: Column) -> list[Column]:
    """Return an offer's revenue saved, cost and benefit, each rounded from its exact value."""
    return [
        round_money(revenue_saved).alias("expected_revenue_saved"),
        round_money(cost).alias("retention_cost"),
        round_money(revenue_saved - cost).alias("expected_benefit"),
    ]


@dataclass(frozen=True)
class OfferEconomics:
    """Cost-benefit expressions for an offer to one account. All four fields are double columns."""

    margin: Column
    annual_risk: Column
    ceiling: Column
    outreach: Column

    def risk_with(self, discount: Column) -> Column:
        return self.annual_risk * (
            1 - self.ceiling * discount_response_fraction(discount)
        )

    def saved(self, discount: Column) -> Column:
        return self.margin * (self.annual_risk - self.risk_with(discount))

    def cost(self, discount: Column) -> Column:
        return self.margin * discount * (1 - self.risk_with(discount)) + self.outreach

    def benefit(self, discount: Column) -> Column:
        return self.saved(discount) - self.cost(discount)

    def amounts(self, discount: Column) -> list[Column]:
        return rounded_amounts(self.saved(discount), self.cost(discount))

    def curve(self, levels_pct: Column) -> Column:
        """Return the rounded amounts for each discount in an array of integer percentages."""

        def compute_amounts(level: Column) -> Column:
            return array(self.saved(level / 100), self.cost(level / 100))

        def build_point(level: Column, amounts: Column) -> Column:
            return struct(
                level.alias("discount_pct"), *rounded_amounts(amounts[0], amounts[1])
            )

        return zip_with(levels_pct, transform(levels_pct, compute_amounts), build_point)

    def breakeven(self) -> Column:
        """Find the largest discount that breaks even by bisection; null if the minimum does not."""

        def bisect_bounds(bounds: Column, _step: Column) -> Column:
            midpoint = (bounds[0] + bounds[1]) / 2
            breaks_even = self.benefit(midpoint) >= 0
            return when(breaks_even, array(midpoint, bounds[1])).otherwise(
                array(bounds[0], midpoint)
            )

        steps = sequence(lit(1), lit(BREAKEVEN_BISECTION_STEPS))
        bounds = aggregate(steps, lit([MIN_DISCOUNT, MAX_DISCOUNT]), bisect_bounds)
        return when(self.benefit(lit(MIN_DISCOUNT)) >= 0, bounds[0])
