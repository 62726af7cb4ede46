"""Allocate a limited retention budget to maximize expected benefit.

Choosing at most one discount per account is a multiple-choice knapsack problem. Its LP relaxation
is solved with a single sort (Sinha and Zoltners, 1979): keep the options on the upper convex hull
of each account's cost-benefit curve, then greedily select the steps between them by marginal
benefit per unit cost until the budget is spent. The optimality gap is less than one step's benefit.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_position,
    col,
    desc,
    element_at,
    expr,
    get,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from keepbook.functions.numbers import zero_if_null
from keepbook.operators.offers import SWEEP_DISCOUNT_LEVELS, with_offer_inputs
from keepbook.operators.ranking import with_running_sums
from keepbook.settings import GROSS_MARGIN
from keepbook.sources.workspace import materialize

_NO_OFFER = (
    "named_struct('pct', int(null), 'cost', 0L, 'benefit', 0L, 'rate', double('inf'))"
)


def budget_plan(
    accounts: DataFrame,
    budget: int | None = None,
    gross_margin: Decimal | float = GROSS_MARGIN,
) -> DataFrame:
    """Return each account's allocated discount, if any, with its cost and expected net benefit.

    ``budget`` defaults to half the total cost of giving every account its best offer.
    """
    if budget is not None and budget < 0:
        raise ValueError(f"The budget must not be negative, not {budget}.")
    inputs_df, inputs = with_offer_inputs(accounts, gross_margin=gross_margin)
    curves = inputs_df.select(
        "customer_id", inputs.curve(lit(list(SWEEP_DISCOUNT_LEVELS))).alias("curve")
    )
    benefits = col("curve.expected_benefit")
    best_offer = element_at(
        "curve", array_position(benefits, array_max(benefits)).cast("int")
    )
    best_cost = when(best_offer.expected_benefit > 0, best_offer.retention_cost).alias(
        "best_cost"
    )
    hulls = materialize(
        curves.select(
            "customer_id", best_cost, _convex_hull(col("curve")).alias("hull")
        )
    )
    if budget is None:
        budget = hulls.agg(zero_if_null(F.sum("best_cost"))).first()[0] // 2

    marginal_cost = col("cost") - zero_if_null(get("hull", col("step") - 1).cost)
    steps = (
        hulls.select("customer_id", "hull", posexplode("hull").alias("step", "option"))
        .select("customer_id", "hull", "step", "option.*")
        .withColumn("extra_cost", marginal_cost)
        .drop("hull")
    )
    cumulative_df = with_running_sums(
        steps, [], [desc("rate"), "customer_id", "step"], ["extra_cost"]
    )
    return (
        cumulative_df.filter((col("running_extra_cost") <= budget) | (col("step") == 0))
        .groupBy("customer_id")
        .agg(
            lit(budget).cast("bigint").alias("budget"),
            max_by("pct", "step").alias("offer_discount_pct"),
            max_by("cost", "step").alias("retention_cost"),
            max_by("benefit", "step").alias("expected_benefit"),
        )
    )


def _convex_hull(curve: Column) -> Column:
    """Build the upper convex hull of a cost-benefit curve, starting from no offer.

    Each step picks the option with the highest marginal benefit per unit cost, stored as ``rate``.
    """
    profitable_options = F.filter(curve, lambda option: option.expected_benefit > 0)

    def extend_hull(hull: Column, _option: Column) -> Column:
        last_step = element_at(hull, -1)

        def to_sortable_step(option: Column) -> Column:
            marginal_cost = option.retention_cost - last_step.cost
            marginal_benefit = option.expected_benefit - last_step.benefit
            rate = least(
                when(marginal_cost > 0, marginal_benefit / marginal_cost),
                last_step.rate,
            )
            step = struct(
                option.discount_pct.alias("pct"),
                option.retention_cost.alias("cost"),
                option.expected_benefit.alias("benefit"),
                rate.alias("rate"),
            )
            return struct(-rate, marginal_cost, -marginal_benefit, step.alias("step"))

        candidates = F.filter(
            curve, lambda option: option.expected_benefit > last_step.benefit
        )
        return array_compact(
            array_append(hull, array_min(transform(candidates, to_sortable_step)).step)
        )

    return aggregate(profitable_options, array(expr(_NO_OFFER)), extend_hull)
