"""Account lists and lookups for customer success teams."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keepbook.operators import concentration, worklists
from keepbook.operators.book import join_company_names, with_customer
from keepbook.operators.frames import union_all
from keepbook.operators.worklists import PageRequest
from keepbook.plans.books import load_scored_accounts
from keepbook.settings import AT_RISK_THRESHOLD, REPORTING_DATE
from keepbook.sources.schemas import SCORED_CUSTOMERS
from keepbook.sources.tables import SourceTables
from keepbook.sources.workspace import materialize

# Default page requests and search pattern, used when the caller provides none.
DEFAULT_PAGES = MappingProxyType(
    {
        "first": PageRequest(),
        "smb_high": PageRequest(
            segment="SMB", risk_band="High", sort="mrr", offset=50, limit=500
        ),
        "paying_late": PageRequest(
            primary_reason="Paying late", sort="urgency", limit=25
        ),
    }
)
DEFAULT_SEARCH = "café|labs.*ltd"

PAGE_COLUMNS = [
    "customer_id",
    "segment",
    "risk_band",
    "primary_reason",
    "mrr",
    "revenue_at_risk",
]


class NotScored(LookupError):
    """Raised when a requested account has no score."""


def action_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Rank at-risk accounts by expected loss, with company name, reasons and account details."""
    tables = SourceTables(spark, data_dir)
    scored_df = load_scored_accounts(
        tables, as_of, scored_source, worklists.ACCOUNT_DETAIL_COLUMNS, threshold
    )
    return worklists.rank_at_risk_accounts(scored_df, tables["customers"], threshold)


def action_list_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    pages: Mapping[str, PageRequest] = DEFAULT_PAGES,
    scored_source: str | None = None,
) -> DataFrame:
    """Return a page of at-risk accounts per named request, sortable by any scored column."""
    tables = SourceTables(spark, data_dir)
    sort_columns = [request.sort for request in pages.values()]
    scored_df = load_scored_accounts(
        tables, as_of, scored_source, [*PAGE_COLUMNS, *sort_columns], threshold
    )
    if "company_name" in sort_columns or any(
        request.search for request in pages.values()
    ):
        scored_df = with_customer(scored_df, tables["customers"], "company_name")
    at_risk_df = materialize(scored_df)
    return union_all(
        worklists.page(at_risk_df, request).select(
            lit(name).alias("page_name"),
            "list_position",
            "total_matches",
            *PAGE_COLUMNS,
        )
        for name, request in pages.items()
    )


def action_list_page(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = None,
    risk_band: str | None = None,
    primary_reason: str | None = None,
    search: str | None = None,
    sort: str = worklists.DEFAULT_SORT,
    offset: int = 0,
    limit: int = 50,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Return one page of at-risk accounts for the given filters, search and sort order."""
    request = PageRequest(
        segment, risk_band, primary_reason, search, sort, offset, limit
    )
    tables = SourceTables(spark, data_dir)
    scored_df = load_scored_accounts(
        tables, as_of, scored_source, [*PAGE_COLUMNS, sort], threshold
    )
    enriched_df = materialize(
        with_customer(scored_df, tables["customers"], "company_name")
    )
    page_df = worklists.page(enriched_df, request).orderBy("list_position")
    return page_df.select("list_position", "total_matches", *enriched_df.columns)


def account_record(
    spark: SparkSession,
    data_dir: str,
    customer_id: int,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Return an account's full scored record and company name, or raise if it has no score."""
    tables = SourceTables(spark, data_dir)
    scored_df = load_scored_accounts(
        tables, as_of, scored_source, SCORED_CUSTOMERS.columns
    )
    enriched_df = with_customer(scored_df, tables["customers"], "company_name")
    account_df = materialize(worklists.get_accounts_by_id(enriched_df, [customer_id]))
    if account_df.isEmpty():
        raise NotScored(f"Account {customer_id} is not scored on {as_of}.")
    return account_df


def account_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_SEARCH,
    as_of: date = REPORTING_DATE,
    threshold: Decimal = AT_RISK_THRESHOLD,
    scored_source: str | None = None,
) -> DataFrame:
    """Return at-risk accounts whose company name matches a case-insensitive regex."""
    tables = SourceTables(spark, data_dir)
    at_risk_df = load_scored_accounts(
        tables, as_of, scored_source, at_risk_from=threshold
    )
    matched_df = join_company_names(at_risk_df, tables["customers"]).filter(
        worklists.name_matches(pattern)
    )
    return matched_df.select(
        "customer_id", "company_name", "churn_probability_90d", "revenue_at_risk"
    )


def account_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    scored_source: str | None = None,
) -> DataFrame:
    """Return the scored record for each account with an offer request."""
    tables = SourceTables(spark, data_dir)
    scored_df = load_scored_accounts(tables, as_of, scored_source, ["reasons"])
    return worklists.get_requested_accounts(tables["offer_requests"], scored_df)


def pareto_revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    share: Decimal = concentration.PARETO_SHARE,
    scored_source: str | None = None,
) -> DataFrame:
    """Return the top accounts that make up ``share`` (default 80%) of total revenue at risk."""
    tables = SourceTables(spark, data_dir)
    enriched_df = join_company_names(
        load_scored_accounts(tables, as_of, scored_source), tables["customers"]
    )
    return concentration.pareto_accounts(enriched_df, share)
