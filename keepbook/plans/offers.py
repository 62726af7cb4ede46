"""Cost-benefit analysis of retention discounts for scored accounts and batches of requests."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from keepbook.operators import offers, quotes
from keepbook.operators.budget import budget_plan
from keepbook.operators.offers import (
    DEFAULT_DISCOUNT,
    DEFAULT_HORIZON_MONTHS,
    OFFER_INPUT_COLUMNS,
)
from keepbook.plans.books import load_scored_accounts
from keepbook.session import run_concurrently
from keepbook.settings import AT_RISK_THRESHOLD, GROSS_MARGIN, REPORTING_DATE
from keepbook.sources.stored import StoredTable
from keepbook.sources.tables import SourceTables
from keepbook.sources.workspace import materialize, resolve_output_dir


def offer_evaluation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    discount: float = DEFAULT_DISCOUNT,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    gross_margin: Decimal = GROSS_MARGIN,
    scored_source: str | None = None,
) -> DataFrame:
    """Compute a discount's risk reduction, revenue saved, cost, benefit and ROI per account."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, OFFER_INPUT_COLUMNS
    )
    return offers.evaluate_discount(
        scored_df, discount, horizon_months, gross_margin
    ).select(
        "customer_id",
        "churn_probability_12m",
        "churn_probability_12m_with_offer",
        "risk_reduction_pp",
        "annual_revenue",
        "retention_cost",
        "expected_revenue_saved",
        "expected_benefit",
        "roi",
    )


def offer_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    discount: float = DEFAULT_DISCOUNT,
    scored_source: str | None = None,
) -> DataFrame:
    """Recommend whether to offer each account the discount, with a one-sentence rationale."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, OFFER_INPUT_COLUMNS
    )
    return offers.evaluate_discount(scored_df, discount).select(
        "customer_id", "recommendation", "rationale"
    )


def breakeven_discount(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Return each account's break-even discount, the upper limit for a negotiation."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, OFFER_INPUT_COLUMNS
    )
    return offers.evaluate_discount(scored_df).select(
        "customer_id", "breakeven_discount_pct"
    )


def benefit_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    scored_source: str | None = None,
) -> DataFrame:
    """Compute revenue saved, cost and benefit per account at each discount from 0% to 40%."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, OFFER_INPUT_COLUMNS
    )
    return offers.compute_benefit_curves(scored_df, horizon_months=horizon_months)


def best_offer(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    scored_source: str | None = None,
) -> DataFrame:
    """Return the discount with the highest net benefit per account and whether it is profitable."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, OFFER_INPUT_COLUMNS
    )
    return offers.select_best_offers(scored_df, horizon_months=horizon_months)


def recoverable_value(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Sum the net benefit of each at-risk account's best offer, counting only profitable offers."""
    at_risk_df = load_scored_accounts(
        SourceTables(spark, data_dir),
        as_of,
        scored_source,
        OFFER_INPUT_COLUMNS,
        threshold,
    )
    return offers.compute_recoverable_total(at_risk_df, threshold)


def retention_budget_plan(
    spark: SparkSession,
    data_dir: str,
    budget: int | None = None,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    gross_margin: Decimal = GROSS_MARGIN,
    scored_source: str | None = None,
) -> DataFrame:
    """Allocate discounts to at-risk accounts to maximize net benefit within a budget.

    The default budget is half the total cost of all profitable best offers.
    """
    at_risk_df = load_scored_accounts(
        SourceTables(spark, data_dir),
        as_of,
        scored_source,
        OFFER_INPUT_COLUMNS,
        threshold,
    )
    return budget_plan(at_risk_df, budget, gross_margin)


def portfolio_discount_whatif(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    gross_margin: Decimal = GROSS_MARGIN,
    scored_source: str | None = None,
) -> DataFrame:
    """Compute portfolio totals for a uniform discount at each level from 0% to 40%."""
    scored_df = load_scored_accounts(
        SourceTables(spark, data_dir), as_of, scored_source, OFFER_INPUT_COLUMNS
    )
    return offers.evaluate_uniform_discounts(scored_df, gross_margin=gross_margin)


def offer_request_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Quote each discount request with its economics, recommendation and the account's best offer.

    ``answered_requests`` also includes the reason codes and benefit curve. Invalid requests and
    requests for unscored accounts are written to ``rejected_requests``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "quotes")
    tables = SourceTables(spark, data_dir)
    scored_df = load_scored_accounts(
        tables, as_of, scored_source, quotes.ACCOUNT_COLUMNS
    )
    validated_df = quotes.validate_requests(
        materialize(tables["offer_requests"].distinct()), scored_df
    )
    output_builders = {
        "answered_requests": quotes.answers,
        "rejected_requests": quotes.refusals,
    }

    def write_output(name: str) -> DataFrame:
        return StoredTable(spark, output_dir, name).replace(
            output_builders[name](validated_df)
        )

    answered_df, rejected_df = run_concurrently(spark, write_output, output_builders)
    return answered_df.unionByName(rejected_df, allowMissingColumns=True).selectExpr(
        "request_id",
        "customer_id",
        "discount_pct",
        "horizon_months",
        "outcome",
        "retention_cost",
        "expected_revenue_saved",
        "expected_benefit",
        "roi",
        "recommendation",
        "breakeven_discount_pct",
        "best_offer.discount_pct AS best_discount_pct",
        "best_offer.expected_benefit AS best_benefit",
        "primary_reason",
    )
