"""Account worklists: ranking, filtering, search, pagination and lookup."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count, count_distinct, desc, lit, row_number

from keepbook.functions.risk import is_at_risk
from keepbook.operators.book import join_company_names
from keepbook.operators.ranking import with_global_rank
from keepbook.settings import AT_RISK_THRESHOLD

# Account columns shown in the action list in addition to risk and revenue.
ACCOUNT_DETAIL_COLUMNS = (
    "segment",
    "tier",
    "state",
    "primary_reason",
    "reasons",
    "discount_pct",
    "seat_utilisation",
    "t90_tickets",
    "tenure_months",
)

DEFAULT_SORT = "revenue_at_risk"
MAX_PAGE_SIZE = 500

# Pages ending within this many rows use a per-partition top-N; deeper pages need a global sort.
DEEP_PAGINATION_THRESHOLD = 10_000


@dataclass(frozen=True)
class PageRequest:
    """Filters, sort column (descending), offset and limit for a page of accounts."""

    segment: str | None = None
    risk_band: str | None = None
    primary_reason: str | None = None
    search: str | None = None
    sort: str = DEFAULT_SORT
    offset: int = 0
    limit: int = 50

    def __post_init__(self):
        if not 1 <= self.limit <= MAX_PAGE_SIZE:
            raise ValueError(f"limit must lie in 1..{MAX_PAGE_SIZE}, not {self.limit}.")
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, not {self.offset}.")

    def condition(self) -> Column:
        """Combine the request's filters into a single predicate."""
        condition = name_matches(self.search) if self.search else lit(True)
        for column in ("segment", "risk_band", "primary_reason"):
            if (filter_value := getattr(self, column)) is not None:
                condition &= col(column) == filter_value
        return condition


def name_matches(pattern: str) -> Column:
    """Check whether the company name contains a regex match (case-insensitive, Unicode-aware)."""
    return col("company_name").rlike(f"(?iu){pattern}")


def rank_at_risk_accounts(
    book: DataFrame, customers: DataFrame, threshold: Decimal = AT_RISK_THRESHOLD
) -> DataFrame:
    """Rank the at-risk accounts found in ``customers`` by revenue at risk rather than by score."""
    accounts = join_company_names(book.filter(is_at_risk(threshold)), customers).select(
        "customer_id",
        "company_name",
        "segment",
        "tier",
        "state",
        "mrr",
        "arr",
        "churn_probability_90d",
        "risk_band",
        "revenue_at_risk",
        "primary_reason",
        "reasons",
        "discount_pct",
        (100 * col("seat_utilisation")).alias("seat_util_pct"),
        "t90_tickets",
        "tenure_months",
    )
    return with_global_rank(
        accounts, [desc("revenue_at_risk"), "customer_id"], "priority_rank"
    )


def page(accounts: DataFrame, request: PageRequest) -> DataFrame:
    """Return one page of ``accounts``, with ``list_position`` and ``total_matches`` columns.

    An unknown sort column falls back to the default.
    """
    matches = accounts.filter(request.condition())
    sort_col = request.sort if request.sort in accounts.columns else DEFAULT_SORT
    order = [desc(sort_col), asc("customer_id")]
    page_end = request.offset + request.limit
    if page_end <= DEEP_PAGINATION_THRESHOLD:
        ranked = (
            matches.orderBy(*order)
            .limit(page_end)
            .withColumn(
                "list_position",
                row_number().over(Window.orderBy(*order)).cast("bigint"),
            )
            .withColumn("total_matches", matches.agg(count("*")).scalar())
        )
    else:
        ranked = with_global_rank(
            matches, order, "list_position", count="total_matches"
        )
    return ranked.filter(col("list_position").between(request.offset + 1, page_end))


def get_accounts_by_id(book: DataFrame, customer_ids: Sequence[int]) -> DataFrame:
    """Return the accounts for a short list of IDs. The filter is pushed down to the scan."""
    return book.filter(col("customer_id").isin(list(customer_ids)))


def get_requested_accounts(requests: DataFrame, book: DataFrame) -> DataFrame:
    """Return each requested account with its request count. Unscored accounts have null details.

    Requests are aggregated before the join, so a hot key is reduced to a single row.
    """
    request_counts = (
        requests.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count_distinct("request_id").alias("requests"))
    )
    return request_counts.join(book, "customer_id", "left").select(
        "customer_id",
        "requests",
        col("scored_at").isNotNull().alias("is_found"),
        "mrr",
        "churn_probability_90d",
        "risk_band",
        "revenue_at_risk",
        "reasons",
    )
