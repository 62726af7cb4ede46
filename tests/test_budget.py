"""Test the retention budget plan against a grid search over uniform benefit-to-cost thresholds."""

import numpy as np
import pytest

from keepbook.plans.offers import retention_budget_plan
from tests.comparing import run_job, run_named_query


def get_profitable_options(data_dir: str) -> dict[int, dict]:
    """Return (cost, benefit) per at-risk account for each profitable offer and for no offer."""
    at_risk_ids = {
        row["customer_id"]
        for row in run_named_query(data_dir, "score_economics")
        if row["is_at_risk"]
    }
    options = {customer_id: {None: (0, 0)} for customer_id in at_risk_ids}
    for point in run_named_query(data_dir, "benefit_curve"):
        if point["customer_id"] in at_risk_ids and point["expected_benefit"] > 0:
            cost_benefit = point["retention_cost"], point["expected_benefit"]
            options[point["customer_id"]][point["discount_pct"]] = cost_benefit
    return options


def best_common_rate_benefit(options: dict[int, dict], budget: int) -> int:
    rates = np.append(0, np.geomspace(1e-3, 1e4, 20_000))
    totals = np.zeros((len(rates), 2), np.int64)
    for account_options in options.values():
        amounts = np.array(sorted(account_options.values()))
        totals += amounts[
            np.argmax(amounts[:, 1] - np.outer(rates, amounts[:, 0]), axis=1)
        ]
    return totals[totals[:, 0] <= budget, 1].max()


@pytest.mark.parametrize(
    "tables, budget",
    [
        ("small_dir", None),
        ("odd_dir", None),
        ("odd_dir", 0),
        ("odd_dir", 10**15),
        ("empty_dir", None),
    ],
)
def test_plan_is_within_budget_and_no_worse_than_grid_search(
    spark, request, tables, budget
):
    data_dir = request.getfixturevalue(tables)
    plan = {
        row["customer_id"]: row
        for row in run_job(retention_budget_plan, spark, data_dir, budget)
    }
    options = get_profitable_options(data_dir)
    if budget is None:
        best_offers = [
            row
            for row in run_named_query(data_dir, "best_offer")
            if row["customer_id"] in options
        ]
        budget = (
            sum(row["retention_cost"] for row in best_offers if row["is_worthwhile"])
            // 2
        )

    assert plan.keys() == options.keys()
    for customer_id, row in plan.items():
        selected = options[customer_id][row["offer_discount_pct"]]
        assert (row["budget"], row["retention_cost"], row["expected_benefit"]) == (
            budget,
            *selected,
        )
    assert sum(row["retention_cost"] for row in plan.values()) <= budget
    total_benefit = sum(row["expected_benefit"] for row in plan.values())
    assert total_benefit >= best_common_rate_benefit(options, budget)
