"""Tests for account pagination, search, and lookup."""

import pytest

from keepbook.operators import portfolio, star, worklists
from keepbook.operators.book import build_external_book
from keepbook.operators.worklists import PageRequest
from keepbook.plans import accounts
from keepbook.settings import REPORTING_DATE
from keepbook.sources.tables import SourceTables
from tests.comparing import assert_same_rows, collect_by_key, records, run_named_query


@pytest.mark.parametrize("options", [{"limit": 0}, {"limit": 501}, {"offset": -1}])
def test_page_request_rejects_out_of_range_limit_or_offset(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        PageRequest(**options)


@pytest.mark.parametrize("offset", [0, 9_990, 9_991, 11_995, 12_000])
def test_pagination_is_consistent_at_small_and_large_offsets(spark, offset):
    accounts_df = spark.range(12_000).selectExpr(
        "id AS customer_id", "id % 7 AS revenue_at_risk"
    )
    sorted_ids = sorted(range(12_000), key=lambda n: (-(n % 7), n))
    page = collect_by_key(
        worklists.page(accounts_df, PageRequest(offset=offset, limit=10)),
        "list_position",
    )
    expected = dict(enumerate(sorted_ids[offset : offset + 10], start=offset + 1))
    assert {position: row["customer_id"] for position, row in page.items()} == expected
    assert all(row["total_matches"] == 12_000 for row in page.values())


@pytest.mark.parametrize(
    "sort", ["churn_probability_90d", "tenure_months", "t90_tickets"]
)
def test_search_results_sort_by_any_scored_table_column(spark, odd_dir, sort):
    request = PageRequest(search=accounts.DEFAULT_SEARCH, sort=sort)
    page = collect_by_key(
        accounts.action_list_pages(spark, odd_dir, pages={"p": request}),
        "list_position",
    )
    matching_ids = {
        row["customer_id"] for row in run_named_query(odd_dir, "account_search")
    }
    sort_values = {
        row["customer_id"]: row[sort]
        for row in run_named_query(odd_dir, "publish_scored_table")
    }
    expected = sorted(matching_ids, key=lambda n: (-sort_values[n], n))
    assert [page[position]["customer_id"] for position in sorted(page)] == expected


def test_search_ignores_case_without_normalising_or_matching_across_lines(
    spark, odd_dir
):
    matches = records(accounts.account_search(spark, odd_dir, threshold=0))
    assert {row["company_name"] for row in matches} == {"CAFÉ Noir", "Labs of Lyon Ltd"}


def test_accounts_are_looked_up_by_id(spark, odd_dir):
    known_ids = [
        row["customer_id"] for row in run_named_query(odd_dir, "score_economics")[:2]
    ]
    accounts_df = build_external_book(SourceTables(spark, odd_dir), REPORTING_DATE)
    assert set(
        collect_by_key(
            worklists.get_accounts_by_id(accounts_df, [*known_ids, 404]), "customer_id"
        )
    ) == set(known_ids)


def test_single_dimension_measures_match_cube_grouping_level(spark, odd_dir):
    measures_df = star.compute_measures(
        build_external_book(SourceTables(spark, odd_dir), REPORTING_DATE), ["segment"]
    )
    cube_rows = [
        r
        for r in run_named_query(odd_dir, "portfolio_measures_cube")
        if r["grouping_level"] == 3
    ]
    assert_same_rows(
        records(measures_df),
        [{c: row[c] for c in measures_df.columns} for row in cube_rows],
    )


@pytest.mark.parametrize("bins", [[], [4], [20, 51]])
def test_risk_histogram_rejects_invalid_bin_counts(spark, empty_dir, bins):
    with pytest.raises(ValueError, match="5 to 50"):
        portfolio.compute_risk_histogram(
            build_external_book(SourceTables(spark, empty_dir), REPORTING_DATE), bins
        )
