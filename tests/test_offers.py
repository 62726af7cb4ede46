"""Test the business rules for retention offers."""

import math
from decimal import Decimal
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, explode, lit

from keepbook.operators import offers
from keepbook.operators.book import with_economics
from keepbook.operators.frames import create_small_df
from keepbook.plans.offers import offer_recommendations, offer_request_quotes
from tests.comparing import collect_by_key, records, run_named_query

ACCOUNT_SCHEMA = (
    "customer_id bigint, mrr decimal(12,2), churn_probability_90d decimal(6,4), "
    "price_sensitivity decimal(5,3), segment string, primary_reason string"
)


def book(spark, *accounts: tuple[str, str, str]):
    """Create SMB accounts from (mrr, 90-day risk, price sensitivity) tuples, with IDs from 0."""
    rows = [
        (n, *map(Decimal, values), "SMB", "Paying late")
        for n, values in enumerate(accounts)
    ]
    return create_small_df(spark, rows, ACCOUNT_SCHEMA)


def quote(spark, mrr: str, risk: str, sensitivity: str, **options) -> dict:
    return records(
        offers.evaluate_discount(book(spark, (mrr, risk, sensitivity)), **options)
    )[0]


@pytest.fixture(scope="module")
def varied_book(spark):
    grid = product(
        ["-50", "0", "3", "900", "70000"], ["0", "0.02", "0.3", "1"], ["0", "0.4", "1"]
    )
    return book(spark, *grid)


def test_quarterly_churn_probability_compounds_to_annual(spark):
    assert quote(spark, "100", "0", "0")["churn_probability_12m"] == 0
    assert quote(spark, "100", "0.5", "0")["churn_probability_12m"] == 0.9375


def test_annual_probability_is_rounded_from_exact_value_for_all_scores(spark):
    score_col = (col("id") * lit(Decimal("0.0001"))).cast("decimal(6,4)").alias("score")
    accounts_df = spark.range(10_001).select(score_col, lit(Decimal(1)).alias("mrr"))
    for row in with_economics(accounts_df, "score").collect():
        assert row.churn_probability_12m == round(1 - (1 - row.score) ** 4, 4)


def test_discount_has_diminishing_returns_on_risk_reduction(spark):
    account_df = book(spark, ("1000", "0.3", "0.6"))
    levels_df = account_df.withColumn("d", explode(lit([0, 0.1, 0.2, 0.3])))
    reductions = [
        row["risk_reduction_pp"]
        for row in records(offers.evaluate_discount(levels_df, col("d")))
    ]
    increments = [curr - prev for prev, curr in pairwise(reductions)]
    assert reductions[0] == 0 and increments[0] > increments[1] > increments[2] > 0


def test_discount_is_more_effective_for_price_sensitive_accounts(spark):
    sensitive, insensitive = (
        quote(spark, "30000", "0.3", sensitivity) for sensitivity in ("0.9", "0.1")
    )
    assert sensitive["risk_reduction_pp"] > insensitive["risk_reduction_pp"]
    assert sensitive["expected_benefit"] > insensitive["expected_benefit"]


@pytest.mark.parametrize(
    "risk, sensitivity, advice, quoted",
    [
        (
            "0.6",
            "0.8",
            offers.RECOMMEND_OFFER,
            ["97.4%", "53.9%", "{expected_benefit:,}"],
        ),
        ("0.12", "0.5", offers.RECOMMEND_OFFER_THIN_MARGIN, ["{expected_benefit:,}"]),
        (
            "0.01",
            "0.349",
            offers.RECOMMEND_FIX_ROOT_CAUSE,
            ["Paying late", "{retention_cost:,}"],
        ),
        (
            "0.09",
            "0.35",
            offers.RECOMMEND_REJECT_DISCOUNT,
            ["{loss:,}", "{breakeven_discount_pct}%"],
        ),
        (
            "0.01",
            "0.35",
            offers.RECOMMEND_REJECT_DISCOUNT,
            ["{loss:,}", "does not pay"],
        ),
    ],
)
def test_recommendation_rationale_includes_key_figures(
    spark, risk, sensitivity, advice, quoted
):
    result = quote(spark, "900000", risk, sensitivity)
    assert result["recommendation"] == advice
    for template in quoted:
        assert (
            template.format(**result, loss=-result["expected_benefit"])
            in result["rationale"]
        )


def test_expected_benefit_equals_revenue_saved_minus_cost(varied_book):
    for row in records(offers.evaluate_discount(varied_book)):
        difference = row["expected_revenue_saved"] - row["retention_cost"]
        assert abs(row["expected_benefit"] - difference) <= 1
        assert row["churn_probability_12m_with_offer"] <= row["churn_probability_12m"]


def test_horizon_and_margin_scale_amounts_but_not_risk(spark):
    one_year = quote(spark, "40000", "0.3", "0.5", gross_margin=0.8)
    two_years = quote(spark, "40000", "0.3", "0.5", gross_margin=0.4, horizon_months=24)
    assert two_years == one_year | {"annual_revenue": 2 * one_year["annual_revenue"]}


def test_expected_benefit_turns_negative_above_breakeven_discount(spark):
    account = "900000", "0.12", "0.5"
    breakeven = quote(spark, *account)["breakeven_discount_pct"] / 100
    assert quote(spark, *account, discount=breakeven - 0.001)["expected_benefit"] > 0
    assert quote(spark, *account, discount=breakeven + 0.001)["expected_benefit"] < 0


def test_breakeven_is_null_when_smallest_discount_is_unprofitable(spark):
    result = quote(spark, "1500", "0.6", "0.9")
    assert result["expected_benefit"] > 0 and result["breakeven_discount_pct"] is None


@pytest.mark.parametrize("levels", [offers.SWEEP_DISCOUNT_LEVELS, [60, 7, 22]])
def test_best_offer_is_lowest_discount_with_max_benefit(varied_book, levels):
    points = collect_by_key(
        offers.compute_benefit_curves(varied_book, levels),
        "customer_id",
        "discount_pct",
    )
    best = collect_by_key(offers.select_best_offers(varied_book, levels), "customer_id")
    for customer_id, account in collect_by_key(
        offers.with_benefit_curve(varied_book, levels), "customer_id"
    ).items():
        curve = [points[customer_id, level] for level in sorted(levels)]
        peak = max(curve, key=lambda point: point["expected_benefit"])
        assert [
            {"customer_id": customer_id} | point for point in account["benefit_curve"]
        ] == curve
        assert {"customer_id": customer_id} | account["best_offer"] == peak
        assert list(best[customer_id].values()) == [
            *peak.values(),
            peak["expected_benefit"] > 0,
        ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_recommendations_match_business_rules_for_all_accounts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for account in run_named_query(data_dir, "offer_stakes"):
        risk_reduction = account["p0"] * account["ceiling"] * (1 - math.exp(-1.2))
        cost = (
            account["margin"] * 0.15 * (1 - account["p0"] + risk_reduction)
            + account["outreach"]
        )
        benefit = account["margin"] * risk_reduction - cost
        conditions = {
            offers.RECOMMEND_OFFER: benefit >= cost > 0,
            offers.RECOMMEND_OFFER_THIN_MARGIN: benefit > 0,
            offers.RECOMMEND_FIX_ROOT_CAUSE: account["price_sensitivity"]
            < Decimal("0.35"),
            offers.RECOMMEND_REJECT_DISCOUNT: True,
        }
        expected[account["customer_id"]] = next(filter(conditions.get, conditions))
    recommendations = records(offer_recommendations(spark, data_dir))
    assert {
        row["customer_id"]: row["recommendation"] for row in recommendations
    } == expected
    assert all(row["rationale"] for row in recommendations)


def test_writes_quotes_with_curve_and_reasons_and_separates_rejections(
    spark, odd_dir, tmp_path
):
    quotes = collect_by_key(
        offer_request_quotes(spark, odd_dir, str(tmp_path)), "request_id"
    )
    reasons = {
        row["customer_id"]: row["reasons"]
        for row in run_named_query(odd_dir, "reason_codes")
    }
    answered = collect_by_key(
        spark.read.parquet(str(tmp_path / "answered_requests")), "request_id"
    )
    rejected = collect_by_key(
        spark.read.parquet(str(tmp_path / "rejected_requests")), "request_id"
    )
    assert sorted([*answered, *rejected]) == sorted(quotes)
    assert {row["outcome"] for row in rejected.values()} == {"invalid", "not_found"}
    for response in answered.values():
        assert [point["discount_pct"] for point in response["benefit_curve"]] == list(
            range(41)
        )
        assert response["reasons"] == reasons[response["customer_id"]]
