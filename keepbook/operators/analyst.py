"""Descriptive analytics on the raw tables that do not require a model."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from keepbook.functions.lookups import first_matching_case, position_in
from keepbook.functions.numbers import (
    floor_div,
    zero_if_null,
    percent,
    ratio,
    round_to_integer,
)
from keepbook.operators.book import join_company_names
from keepbook.operators.frames import deduplicate_by_key
from keepbook.operators.ranking import with_global_rank

# Buckets for an account's ticket count in its last quarter, with inclusive upper bounds.
TICKET_BUCKETS = {"0 tickets": 0, "1-2": 2, "3-5": 5}
TOP_TICKET_BUCKET = "6+"
LAST_QUARTER_DAYS = 90

# A decliner is an account whose logins fell by more than half over three usage months. It is
# silent if it has opened no ticket since QUIET_DAYS before the reporting date.
DECLINE_MONTHS = 3
QUIET_DAYS = 91


def churn_by_ticket_load(
    subscriptions: DataFrame, tickets: DataFrame, as_of: date
) -> DataFrame:
    """Compute churn rate by ticket count in the quarter up to ``end_date``, or ``as_of`` if null.

    Tickets are pre-aggregated by account and day before joining to subscriptions, which limits
    join skew to one row per account and calendar day.
    """
    daily_tickets_df = (
        deduplicate_by_key(tickets, ["ticket_id"])
        .groupBy("customer_id", "created_at")
        .agg(
            F.count("*").alias("tickets"),
            F.sum("csat_score").alias("csat_sum"),
            F.count("csat_score").alias("ratings"),
        )
    )
    age_days = datediff(coalesce("end_date", lit(as_of)), "created_at")
    recent_tickets = when(age_days.between(0, LAST_QUARTER_DAYS), col("tickets"))
    accounts_df = (
        subscriptions.join(daily_tickets_df, "customer_id", "left")
        .groupBy("customer_id", "subscription_id", _has_churned().alias("has_churned"))
        .agg(
            zero_if_null(F.sum(recent_tickets)).alias("tickets"),
            ratio(F.sum("csat_sum"), F.sum("ratings")).alias("csat"),
        )
    )
    conditions = {
        name: col("tickets") <= limit for name, limit in TICKET_BUCKETS.items()
    }
    bucket_order = position_in([*TICKET_BUCKETS, TOP_TICKET_BUCKET], "ticket_bucket")
    return (
        accounts_df.withColumn(
            "ticket_bucket", first_matching_case(conditions, TOP_TICKET_BUCKET)
        )
        .groupBy("ticket_bucket", bucket_order.alias("bucket_order"))
        .agg(
            F.count("*").alias("accounts"),
            avg("csat").alias("avg_csat"),
            percent(count_if("has_churned"), F.count("*"), 1).alias("churn_rate_pct"),
        )
    )


def churn_by_discount(subscriptions: DataFrame) -> DataFrame:
    """Compute account and revenue churn by discount quintile, where 1 is the least discounted."""
    discounts_df = subscriptions.select(
        "discount_pct",
        "customer_id",
        "subscription_id",
        "mrr",
        _has_churned().alias("has_churned"),
    )
    ranked_df = with_global_rank(
        discounts_df,
        ["discount_pct", "customer_id", "subscription_id"],
        "rank",
        "count",
    )
    churned_mrr = F.sum(when(col("has_churned"), col("mrr")))
    return ranked_df.groupBy(
        ntile_from_rank(col("rank"), col("count"), 5).alias("discount_quintile")
    ).agg(
        F.round(F.min("discount_pct"), 1).cast("double").alias("min_discount"),
        F.round(F.max("discount_pct"), 1).cast("double").alias("max_discount"),
        F.count("*").alias("accounts"),
        percent(count_if("has_churned"), F.count("*"), 1).alias("logo_churn_pct"),
        percent(churned_mrr, F.sum("mrr"), 1).alias("revenue_churn_pct"),
        round_to_integer(churned_mrr).alias("mrr_lost"),
    )


def ntile_from_rank(rank: Column, count: Column, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a rank. Tile sizes differ by at most one, larger tiles first."""
    size = floor_div(count, num_tiles)
    remainder = count % num_tiles
    offset = rank - 1
    index = when(
        offset < remainder * (size + 1), floor_div(offset, size + 1)
    ).otherwise(floor_div(offset - remainder, size))
    return (index + 1).cast("int")


def largest_silent_decliners(
    usage: DataFrame,
    subscriptions: DataFrame,
    customers: DataFrame,
    tickets: DataFrame,
    as_of: date,
    top_n: int,
) -> DataFrame:
    """Return the top active accounts by MRR with logins down over 50% and no recent tickets."""
    # collect_set deduplicates before the shuffle and holds one entry per calendar month.
    login_history = sort_array(collect_set(struct("month_start", "logins")), asc=False)
    current = col("logins_now").cast("bigint")
    previous = col("logins_3m_ago")
    decliners_df = (
        usage.groupBy("customer_id")
        .agg(login_history.logins.alias("logins"))
        .select(
            "customer_id",
            get("logins", DECLINE_MONTHS).alias("logins_3m_ago"),
            get("logins", 0).alias("logins_now"),
        )
        .filter(current * 2 < previous)
    )
    last_ticket_df = (
        tickets.filter(col("created_at") >= as_of - timedelta(days=QUIET_DAYS))
        .groupBy("customer_id")
        .agg(F.max("created_at").alias("last_ticket"))
    )
    active_df = subscriptions.filter(col("status") == "Active").select(
        "customer_id", "mrr"
    )
    silent_decliners_df = (
        decliners_df.join(active_df, "customer_id")
        .join(last_ticket_df, "customer_id", "left")
        .filter(col("last_ticket").isNull())
    )
    pct_change = (
        percent(current - previous, previous, 0).cast("bigint").alias("pct_change")
    )
    return (
        join_company_names(silent_decliners_df, customers)
        .orderBy(desc("mrr"), "customer_id")
        .limit(top_n)
        .select(
            "customer_id",
            "company_name",
            "mrr",
            "logins_3m_ago",
            "logins_now",
            pct_change,
        )
    )


def _has_churned() -> Column:
    return col("status") == "Churned"
