"""Test the main reports against hand-calculated values for a four-account portfolio."""

from datetime import date
from decimal import Decimal

import pytest

from keepbook.plans import accounts, dashboard, history, offers, scores, snapshots
from keepbook.settings import REPORTING_DATE, VALID_DATE
from tests import rows
from tests.comparing import run_job

# MRR and 90-day churn probability by customer ID. The annual probabilities are 0.9375, 0.4780,
# 0.1855 and 0, so the revenue at risk is 11,250, 11,472, 1,113 and 0.
PORTFOLIO = {1: (1000, "0.5"), 2: (2000, "0.15"), 3: (500, "0.05"), 4: (1500, "0")}


@pytest.fixture(scope="module")
def book_dir(spark, tmp_path_factory) -> str:
    april, may = date(2026, 4, 10), date(2026, 5, 20)
    subscription_periods = {
        1: (april, None),
        2: (april, may),
        3: (may, None),
        4: (april, None),
    }
    return rows.write_tables(
        tmp_path_factory.mktemp("book"),
        price_plans=[rows.plan()],
        customers=[*map(rows.customer, PORTFOLIO)],
        subscriptions=[
            rows.subscription(
                n, mrr=Decimal(PORTFOLIO[n][0]), start_date=start, end_date=end
            )
            for n, (start, end) in subscription_periods.items()
        ],
        model_scores=[
            rows.score(n, PORTFOLIO[n][1], day)
            for n in PORTFOLIO
            for day in (VALID_DATE, REPORTING_DATE)
        ],
        retention_offers=[
            rows.offer(n, n, VALID_DATE, None if n % 2 else "0.1") for n in PORTFOLIO
        ],
        churn_events=[rows.churn_event(1, date(2026, 3, 31))],
    )


def table(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def test_portfolio_kpis_match_expected_values(spark, book_dir):
    assert table(dashboard.portfolio_kpis(spark, book_dir)) == [
        (4, 2, 50.0, 17.5, 60_000, 23_835, 36_000, 1_250, REPORTING_DATE)
    ]


def test_risk_band_upper_bounds_are_inclusive(spark, book_dir):
    assert table(dashboard.risk_bands(spark, book_dir)) == [
        ("Critical", 1, 12_000, 11_250, 50.0, 25.0, 20.0),
        ("Low", 2, 24_000, 1_113, 2.5, 50.0, 40.0),
        ("Watch", 1, 24_000, 11_472, 15.0, 25.0, 40.0),
    ]


def test_action_list_ranks_by_revenue_at_risk(spark, book_dir):
    ranked_df = accounts.action_list(spark, book_dir)
    assert table(ranked_df, "priority_rank", "customer_id") == [(1, 2), (2, 1)]
    higher_threshold_df = accounts.action_list(
        spark, book_dir, threshold=Decimal("0.15001")
    )
    assert table(higher_threshold_df, "customer_id") == [(1,)]


def test_account_counts_as_active_in_its_churn_month(spark, book_dir):
    assert table(history.monthly_churn(spark, book_dir)) == [
        (date(2026, 4, 1), 3, 4_500, 0, 0, 0.0, 0.0),
        (date(2026, 5, 1), 4, 5_000, 1, 2_000, 25.0, 40.0),
        (date(2026, 6, 1), 3, 3_000, 0, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        offers.offer_recommendations,
        scores.approx_at_risk_reach,
        scores.approx_pareto_cutoff,
        snapshots.approx_healthy_values,
    ],
)
def test_jobs_without_exact_reference_have_valid_columns_and_keys(spark, tiny_dir, job):
    assert run_job(job, spark, tiny_dir)
