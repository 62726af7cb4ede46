"""Batch evaluation of retention offers across the account portfolio.

Accounts need ``mrr``, ``churn_probability_90d`` and the ``OFFER_INPUT_COLUMNS``. Each account's
discount levels are exploded and aggregated within its partition, so they are never shuffled.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    format_string,
    least,
    lit,
    pmod,
    when,
)

from keepbook.functions.lookups import first_matching_case
from keepbook.functions.numbers import zero_if_null, round_to_integer
from keepbook.functions.offers import (
    OUTREACH_COST,
    OfferEconomics,
    outreach_cost,
    discount_response_fraction,
    uplift_ceiling,
    round_money,
)
from keepbook.functions.risk import annual_probability, is_at_risk
from keepbook.settings import AT_RISK_THRESHOLD, GROSS_MARGIN

OFFER_INPUT_COLUMNS = ("segment", "price_sensitivity", "primary_reason")

DEFAULT_DISCOUNT = 0.15
DEFAULT_HORIZON_MONTHS = 12

# Discounts in whole percent: the full sweep, and a coarser grid for the portfolio total.
SWEEP_DISCOUNT_LEVELS = range(0, 41)
PORTFOLIO_DISCOUNT_LEVELS = range(0, 31, 5)

# Cap the probability so that no account is priced as certain to churn.
MAX_CHURN_PROBABILITY = 0.999

# Below this price sensitivity, recommend fixing the root cause when an offer is unprofitable.
PRICE_SENSITIVITY_THRESHOLD = Decimal("0.35")

RECOMMEND_OFFER = "Offer the discount"
RECOMMEND_OFFER_THIN_MARGIN = "Offer, but the margin is thin"
RECOMMEND_FIX_ROOT_CAUSE = "Do not discount - fix the root cause"
RECOMMEND_REJECT_DISCOUNT = "Do not discount at this level"


def with_offer_inputs(
    accounts: DataFrame,
    horizon_months: Column | int = DEFAULT_HORIZON_MONTHS,
    gross_margin: Decimal | float = GROSS_MARGIN,
) -> tuple[DataFrame, OfferEconomics]:
    """Precompute the per-account inputs shared by all discount levels.

    The horizon scales revenue only; probabilities remain annual.
    """
    quarterly_risk = least(
        col("churn_probability_90d").cast("double"), lit(MAX_CHURN_PROBABILITY)
    )
    columns = {
        "_margin": float(gross_margin)
        * lit(horizon_months)
        * col("mrr").cast("double"),
        "_annual_risk": annual_probability(quarterly_risk),
        "_ceiling": uplift_ceiling("price_sensitivity"),
        "_outreach": outreach_cost("segment"),
    }
    return accounts.withColumns(columns), OfferEconomics(*map(col, columns))


def evaluate_discount(
    accounts: DataFrame,
    discount: Column | float = DEFAULT_DISCOUNT,
    horizon_months: Column | int = DEFAULT_HORIZON_MONTHS,
    gross_margin: Decimal | float = GROSS_MARGIN,
) -> DataFrame:
    """Compute the expected benefit of one discount for every account and add a recommendation."""
    offer_inputs, economics = with_offer_inputs(accounts, horizon_months, gross_margin)
    discount = lit(discount)
    baseline_risk = economics.annual_risk
    risk_with_offer = col("_risk_with_offer")
    revenue_saved = col("_saved")
    cost = col("_cost")
    benefit = revenue_saved - cost
    evaluated = offer_inputs.withColumns(
        {
            "_risk_with_offer": economics.risk_with(discount),
            "_saved": economics.saved(discount),
            "_cost": economics.cost(discount),
            "breakeven_discount_pct": bround(100 * economics.breakeven(), 1),
        }
    )
    recommendation_rules = {
        RECOMMEND_OFFER: (cost > 0) & (benefit >= cost),
        RECOMMEND_OFFER_THIN_MARGIN: benefit > 0,
        RECOMMEND_FIX_ROOT_CAUSE: col("price_sensitivity")
        < lit(PRICE_SENSITIVITY_THRESHOLD),
    }
    recommendations = evaluated.withColumns(
        {
            "churn_probability_12m": bround(baseline_risk, 4),
            "churn_probability_12m_with_offer": bround(risk_with_offer, 4),
            "risk_reduction_pp": bround(100 * (baseline_risk - risk_with_offer), 2),
            "annual_revenue": round_to_integer(
                col("mrr") * horizon_months, half_even=True
            ),
            "retention_cost": round_money(cost),
            "expected_revenue_saved": round_money(revenue_saved),
            "expected_benefit": round_money(benefit),
            "roi": when(cost > 0, bround(benefit / cost, 2)).otherwise(0.0),
            "recommendation": first_matching_case(
                recommendation_rules, RECOMMEND_REJECT_DISCOUNT
            ),
        }
    )
    temp_columns = [name for name in recommendations.columns if name.startswith("_")]
    return recommendations.withColumn("rationale", _rationale(discount)).drop(
        *temp_columns
    )


def compute_benefit_curves(
    accounts: DataFrame,
    levels_pct: Sequence[int] = SWEEP_DISCOUNT_LEVELS,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
) -> DataFrame:
    """Return revenue saved, cost and net benefit, with one row per account and discount level."""
    offer_inputs, economics = with_offer_inputs(accounts, horizon_months)
    return offer_inputs.withColumn(
        "discount_pct", explode(_discount_levels_array(levels_pct))
    ).select(
        "customer_id", "discount_pct", *economics.amounts(col("discount_pct") / 100)
    )


def with_benefit_curve(
    accounts: DataFrame,
    levels_pct: Sequence[int] = SWEEP_DISCOUNT_LEVELS,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
) -> DataFrame:
    """Add the ``benefit_curve`` as an array, and its first maximum as ``best_offer``."""
    offer_inputs, economics = with_offer_inputs(accounts, horizon_months)
    curve = economics.curve(_discount_levels_array(levels_pct)).alias("benefit_curve")
    benefits = col("benefit_curve.expected_benefit")
    best_index = array_position(benefits, array_max(benefits)).cast("int")
    best_offer = element_at("benefit_curve", best_index)
    return offer_inputs.select(*accounts.columns, curve).withColumn(
        "best_offer", best_offer
    )


def select_best_offers(
    accounts: DataFrame,
    levels_pct: Sequence[int] = SWEEP_DISCOUNT_LEVELS,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
) -> DataFrame:
    """Select each account's discount with the highest expected benefit, even if it is negative.

    Ties on rounded benefit go to the smallest discount. Benefit and discount are encoded in one
    number, because taking the max of a struct would make Spark sort the levels of all accounts.
    """
    offer_inputs, economics = with_offer_inputs(accounts, horizon_months)
    discount_pct = col("best_discount_pct")
    radix = max(levels_pct) + 1
    ranking_key = (
        round_money(economics.benefit(discount_pct / 100)) * radix - discount_pct
    )
    return (
        offer_inputs.withColumn(
            "best_discount_pct", explode(_discount_levels_array(levels_pct))
        )
        .groupBy("customer_id", *vars(economics).values())
        .agg(
            pmod(-F.max(ranking_key), lit(radix)).cast("int").alias("best_discount_pct")
        )
        .select("customer_id", discount_pct, *economics.amounts(discount_pct / 100))
        .withColumn("is_worthwhile", col("expected_benefit") > 0)
    )


def compute_recoverable_total(
    accounts: DataFrame,
    threshold: Decimal = AT_RISK_THRESHOLD,
    levels_pct: Sequence[int] = PORTFOLIO_DISCOUNT_LEVELS,
) -> DataFrame:
    """Sum the expected benefit of each at-risk account's best offer, for profitable offers only."""
    positive_benefit = when(col("is_worthwhile"), col("expected_benefit"))
    return select_best_offers(accounts.filter(is_at_risk(threshold)), levels_pct).agg(
        count("*").alias("at_risk_accounts"),
        count_if("is_worthwhile").alias("worthwhile_accounts"),
        zero_if_null(F.sum(positive_benefit)).alias("recoverable_value"),
    )


def evaluate_uniform_discounts(
    accounts: DataFrame,
    levels_pct: Sequence[int] = SWEEP_DISCOUNT_LEVELS,
    gross_margin: Decimal | float = GROSS_MARGIN,
    default_outreach_cost: float = OUTREACH_COST["Enterprise"],
) -> DataFrame:
    """Compute portfolio totals for each level, assuming every account gets the same discount.

    The totals are linear in a few portfolio-wide sums, so one aggregation covers all levels. This
    is the conservative BI variant: unknown segments default to the Enterprise outreach cost.
    """
    margin = float(gross_margin) * DEFAULT_HORIZON_MONTHS * col("mrr").cast("double")
    annual_risk = annual_probability("churn_probability_90d")
    max_uplift = col("ceiling")
    totals = accounts.withColumn("ceiling", uplift_ceiling("price_sensitivity")).agg(
        avg(annual_risk).alias("churn_risk_12m"),
        avg(max_uplift).alias("mean_ceiling"),
        F.sum(margin * annual_risk * max_uplift).alias("savable"),
        F.sum(margin * (1 - annual_risk)).alias("safe"),
        F.sum(outreach_cost("segment", default_outreach_cost)).alias("outreach"),
    )
    discount = col("discount_pct") / 100
    revenue_saved = col("savable") * discount_response_fraction(discount)
    cost = discount * (col("safe") + revenue_saved) + col("outreach")
    return (
        totals.filter(col("outreach").isNotNull())
        .withColumn("discount_pct", explode(_discount_levels_array(levels_pct)))
        .select(
            "discount_pct",
            "churn_risk_12m",
            (col("mean_ceiling") * discount_response_fraction(discount)).alias(
                "avg_uplift"
            ),
            revenue_saved.alias("expected_revenue_saved"),
            cost.alias("retention_cost"),
            (revenue_saved - cost).alias("expected_benefit"),
            (revenue_saved > cost).alias("is_positive"),
        )
    )


def _discount_levels_array(levels_pct: Sequence[int]) -> Column:
    return lit(sorted(set(levels_pct)))


def _rationale(discount: Column) -> Column:
    """Build a one-sentence explanation of the recommendation with its supporting figures."""
    discount_pct = 100 * discount.cast("double")
    benefit = col("expected_benefit")
    breakeven = col("breakeven_discount_pct")
    messages = {
        RECOMMEND_OFFER: format_string(
            "%.0f%% off lowers the yearly churn risk from %.1f%% to %.1f%% and gains %,d net.",
            discount_pct,
            100 * col("churn_probability_12m"),
            100 * col("churn_probability_12m_with_offer"),
            benefit,
        ),
        RECOMMEND_OFFER_THIN_MARGIN: format_string(
            "%.0f%% off gains only %,d net, less than the offer costs.",
            discount_pct,
            benefit,
        ),
        RECOMMEND_FIX_ROOT_CAUSE: format_string(
            "The main reason is '%s', which money does little about; the offer would cost %,d.",
            "primary_reason",
            "retention_cost",
        ),
        RECOMMEND_REJECT_DISCOUNT: concat(
            format_string("%.0f%% off loses %,d; ", discount_pct, -benefit),
            when(
                breakeven.isNull(), "even the smallest discount does not pay."
            ).otherwise(format_string("a discount breaks even at %.1f%%.", breakeven)),
        ),
    }
    recommendation = col("recommendation")
    return coalesce(
        *[when(recommendation == label, message) for label, message in messages.items()]
    )
