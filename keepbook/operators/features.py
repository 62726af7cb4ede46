"""Point-in-time features: what was known about each account on a snapshot date.

All snapshot dates are built together. Each activity table is scanned once, filtered to the combined
lookback range, deduplicated and aggregated once per account and date. Every step partially
aggregates before it shuffles, so neither a hot key (an account with a third of all tickets) nor a
row duplicated a million times causes task skew. Only the aggregates are joined.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    inline_outer,
    least,
    lit,
    struct,
    when,
)

from keepbook.functions.dates import days_to_months, explode_dates
from keepbook.functions.numbers import at_least_one, clip, ratio
from keepbook.functions.risk import annual_revenue, churns_within_horizon, is_active_on
from keepbook.operators.frames import compute_group_checksums, deduplicate_by_key
from keepbook.operators.skew import lookup_join
from keepbook.session import run_concurrently, estimate_partition_count
from keepbook.settings import HORIZON_DAYS, REPORTING_DATE
from keepbook.sources.tables import Catalog
from keepbook.sources.workspace import materialize

SNAPSHOT_KEY = ["customer_id", "snapshot_date"]
LABEL = "churned_90d"

# The forty features and their types, by feature group.
CONTRACT_SCHEMA = {
    "segment": "string",
    "industry": "string",
    "acquisition_channel": "string",
    "state": "string",
    "mrr": "decimal(12,2)",
    "discount_pct": "decimal(5,2)",
    "billing_cycle": "string",
    "seats_licensed": "int",
    "tier": "string",
    "features_available": "smallint",
    "tenure_months": "double",
    "arr": "decimal(14,2)",
}
ENGAGEMENT_SCHEMA = {
    "u3m_logins": "bigint",
    "u3m_active_days": "bigint",
    "u3m_seats_active": "double",
    "u3m_api_calls": "bigint",
    "u1m_logins": "bigint",
    "u1m_active_days": "bigint",
    "u1m_seats_active": "double",
    "seat_utilisation": "double",
    "feature_adoption": "double",
    "logins_per_seat_3m": "double",
    "active_day_rate_3m": "double",
}
MOMENTUM_SCHEMA = {
    "login_trend_pct": "double",
    "seat_trend_pct": "double",
    "months_since_activity": "double",
}
SUPPORT_SCHEMA = {
    "t90_tickets": "bigint",
    "t90_high_sev": "bigint",
    "t90_escalations": "bigint",
    "t90_avg_csat": "double",
    "t90_avg_resolution_h": "double",
    "t365_tickets": "bigint",
    "t365_avg_csat": "double",
    "tickets_per_seat_90d": "double",
}
BILLING_FEATURES = {
    "p180_invoices": "bigint",
    "p180_late": "bigint",
    "p180_failed": "bigint",
    "p180_avg_days_late": "double",
    "p180_max_days_late": "int",
    "late_payment_rate_180d": "double",
}
FEATURES = (
    CONTRACT_SCHEMA
    | ENGAGEMENT_SCHEMA
    | MOMENTUM_SCHEMA
    | SUPPORT_SCHEMA
    | BILLING_FEATURES
)
CATEGORICAL_FEATURES = [name for name, dtype in FEATURES.items() if dtype == "string"]
NUMERIC_FEATURES = [name for name in FEATURES if name not in CATEGORICAL_FEATURES]

SNAPSHOT_COLUMNS = {
    "customer_id": "bigint",
    "snapshot_date": "date",
    **FEATURES,
    LABEL: "int",
}
SNAPSHOT_DDL = ", ".join(f"{name} {dtype}" for name, dtype in SNAPSHOT_COLUMNS.items())

# An n-day lookback window covers the dates in (snapshot - n days, snapshot].
MONTH_DAYS = 31
QUARTER_DAYS = 92
RECENT_SUPPORT_LOOKBACK_DAYS = 90
SUPPORT_LOOKBACK_DAYS = 365
BILLING_LOOKBACK_DAYS = 180

WORKING_DAYS_PER_QUARTER = 66
NEUTRAL_CSAT = 4.0
NEVER_ACTIVE_MONTHS = 99.0
HIGH_SEVERITIES = ("High", "Critical")

# Spark sizes partitions by input bytes, which ignores that each row is then exploded per date.
# With more than a few dates, size partitions by the number of (account, date) pairs instead.
SNAPSHOT_COUNT_THRESHOLD = 4
CASES_PER_TASK = 250_000


def build_snapshots(
    tables: Catalog, dates: Sequence[date], observed_through: date
) -> DataFrame:
    """Build the features and churn label for every account active on each date.

    The label is null for a date whose horizon ends after ``observed_through``.
    """
    accounts = get_active_accounts(
        tables["subscriptions"], tables["churn_events"], dates
    )
    is_label_mature = col("snapshot_date") <= observed_through - timedelta(
        days=HORIZON_DAYS
    )
    label = when(is_label_mature, churns_within_horizon("snapshot_date"))
    return with_features(accounts, tables, dates).select(
        *SNAPSHOT_KEY, *FEATURES, label.alias(LABEL)
    )


def build_labeled_snapshots(tables: Catalog, snapshot_keys: DataFrame) -> DataFrame:
    """Build labeled snapshot rows for only the (account, date) pairs in ``snapshot_keys``.

    Activity is aggregated per account and day and joined only to that account's dates, so the cost
    scales with the number of pairs rather than the number of distinct dates.
    """
    cases = materialize(snapshot_keys.select(*SNAPSHOT_KEY).distinct())
    min_date, max_date = cases.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    date_bounds = [min_date, max_date] if min_date else [REPORTING_DATE]
    accounts = (
        cases.join(tables["subscriptions"], "customer_id")
        .join(
            tables["churn_events"].select("customer_id", "churn_date"),
            "customer_id",
            "left",
        )
        .filter(
            (col("start_date") <= col("snapshot_date")) & is_active_on("snapshot_date")
        )
    )
    return with_features(accounts, tables, date_bounds, cases).select(
        *SNAPSHOT_KEY, *FEATURES, churns_within_horizon("snapshot_date").alias(LABEL)
    )


def compute_input_checksums(
    tables: Catalog, dates: Sequence[date], observed_through: date
) -> dict[date, list]:
    """Compute per-date checksums to detect changes in the source rows visible to each snapshot."""
    start_dates = tables["subscriptions"].select("customer_id", "start_date")
    dated_sources = [
        (tables["price_plans"], lit(min(dates))),
        (tables["customers"].join(start_dates, "customer_id"), "start_date"),
        (tables["subscriptions"].drop("end_date", "status"), "start_date"),
        (
            tables["churn_events"].drop("churn_reason"),
            date_sub("churn_date", HORIZON_DAYS),
        ),
        (tables["usage_monthly"].drop("loaded_on"), "month_start"),
        (select_ticket_facts(tables["support_tickets"]), "created_at"),
        (select_invoice_facts(tables["invoices"]), "invoice_date"),
    ]
    table_checksums = run_concurrently(
        start_dates.sparkSession,
        lambda source: compute_group_checksums(*source),
        dated_sources,
    )
    return {
        day: [
            day + timedelta(days=HORIZON_DAYS) <= observed_through,
            *[
                sum(
                    checksum
                    for visible_from, checksum in checksums.items()
                    if visible_from <= day
                )
                for checksums in table_checksums
            ],
        ]
        for day in dates
    }


def get_active_accounts(
    subscriptions: DataFrame, churn_events: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return one row per date and subscription that had started and not churned by that date."""
    return (
        subscriptions.filter(col("start_date") <= max(dates))
        .join(churn_events.select("customer_id", "churn_date"), "customer_id", "left")
        .withColumn("snapshot_date", explode_dates(dates))
        .filter(
            (col("start_date") <= col("snapshot_date")) & is_active_on("snapshot_date")
        )
    )


def with_features(
    accounts: DataFrame,
    tables: Catalog,
    dates: Sequence[date],
    cases: DataFrame | None = None,
) -> DataFrame:
    """Add all five feature groups to subscription rows that have a ``snapshot_date``.

    If ``cases`` (distinct account and date pairs) is given, ``dates`` need only span its range.
    """
    num_partitions = _estimate_snapshot_partitions(tables["subscriptions"], dates)
    accounts = with_contract_features(
        accounts, tables["customers"], tables["price_plans"], num_partitions
    )
    accounts = with_usage_features(
        accounts, tables["usage_monthly"], dates, cases, num_partitions
    )
    accounts = with_support_features(
        accounts, tables["support_tickets"], dates, cases, num_partitions
    )
    return with_billing_features(
        accounts, tables["invoices"], dates, cases, num_partitions
    )


def with_plan_features(accounts: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Add the plan's tier and feature count; null for an unknown plan."""
    plans = price_plans.select("plan_id", "tier", "features_available")
    return lookup_join(accounts, plans, ["plan_id"], spread_by=["customer_id"])


def with_profile_features(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer profile attributes and tenure; null for an unknown customer."""
    profiles = customers.select(
        "customer_id",
        "signup_date",
        "segment",
        "industry",
        "acquisition_channel",
        "state",
    )
    tenure = days_to_months(datediff("snapshot_date", "signup_date"))
    return accounts.join(profiles, "customer_id", "left").withColumn(
        "tenure_months", tenure
    )


def with_contract_features(
    accounts: DataFrame,
    customers: DataFrame,
    price_plans: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the customer's profile, plan and annual recurring revenue.

    Subscriptions store only current terms, so historical snapshots use the current price and seats.
    If ``num_partitions`` is set, downstream joins on account and date keep that partition count.
    """
    enriched = with_plan_features(
        with_profile_features(accounts, customers), price_plans
    )
    return _maybe_repartition(enriched, num_partitions, *SNAPSHOT_KEY).withColumn(
        "arr", annual_revenue("mrr")
    )


def with_engagement_features(
    accounts: DataFrame, usage: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add trailing-quarter usage to accounts with plan features, scanning only that quarter."""
    in_lookback = _lookback_filter("month_start", dates, QUARTER_DAYS)
    monthly_usage = _select_usage_months(
        usage.filter(in_lookback), collect_set(_monthly_usage_struct())
    )
    aggregates = _aggregate_by_account(
        monthly_usage, "month_start", dates, QUARTER_DAYS, _engagement_measures()
    )
    return _join_aggregates(accounts, aggregates).withColumns(_engagement_ratios())


def with_momentum_features(
    accounts: DataFrame,
    usage: DataFrame,
    dates: Sequence[date],
    cases: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add quarter-over-quarter usage trends and the time since the last login."""
    return _join_aggregates(
        accounts, _aggregate_usage_history(usage, dates, cases, num_partitions)
    ).withColumns(_momentum_features())


def with_usage_features(
    accounts: DataFrame,
    usage: DataFrame,
    dates: Sequence[date],
    cases: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add engagement and momentum features in a single pass over the usage table."""
    return with_momentum_features(
        accounts, usage, dates, cases, num_partitions
    ).withColumns(_engagement_ratios())


def with_recent_support_features(
    accounts: DataFrame, tickets: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add 90-day ticket volume, severity and CSAT features, scanning only that window."""
    return _with_ticket_features(
        accounts, tickets, dates, RECENT_SUPPORT_LOOKBACK_DAYS, {}
    )


def with_support_features(
    accounts: DataFrame,
    tickets: DataFrame,
    dates: Sequence[date],
    cases: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 90-day and 365-day support features in a single pass."""
    annual_measures = {
        "t365_tickets": F.sum("tickets"),
        "t365_avg_csat": ratio(F.sum("csat"), F.sum("ratings")),
    }
    return _with_ticket_features(
        accounts,
        tickets,
        dates,
        SUPPORT_LOOKBACK_DAYS,
        annual_measures,
        cases,
        num_partitions,
    )


def with_billing_features(
    accounts: DataFrame,
    invoices: DataFrame,
    dates: Sequence[date],
    cases: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add features for late and failed payment frequency and days overdue."""
    recent_invoices = invoices.filter(
        _lookback_filter("invoice_date", dates, BILLING_LOOKBACK_DAYS)
    )
    deduplicated = _maybe_repartition(
        deduplicate_by_key(select_invoice_facts(recent_invoices), ["invoice_id"]),
        num_partitions,
        "invoice_id",
    )
    metric_specs = {
        "invoices": (F.sum, lit(1)),
        "late": (F.sum, (col("days_late") > 0).cast("int")),
        "failed": (F.sum, col("has_failed").cast("int")),
        "days_late": (F.sum, col("days_late")),
        "most_days_late": (F.max, col("days_late")),
    }
    measures = {
        "p180_invoices": F.sum("invoices"),
        "p180_late": F.sum("late"),
        "p180_failed": F.sum("failed"),
        "p180_avg_days_late": F.sum("days_late") / F.sum("invoices"),
        "p180_max_days_late": F.max("most_days_late"),
        "late_payment_rate_180d": F.sum("late") / F.sum("invoices"),
    }
    activity = _prepare_activity(
        deduplicated,
        "invoice_date",
        metric_specs,
        daily=cases is not None or bool(num_partitions),
    )
    return _join_aggregates(
        accounts,
        _aggregate_by_account(
            activity,
            "invoice_date",
            dates,
            BILLING_LOOKBACK_DAYS,
            measures,
            cases,
            num_partitions,
        ),
    )


def select_ticket_facts(tickets: DataFrame) -> DataFrame:
    """Select ticket columns without the text fields to keep shuffled rows narrow and fixed-width."""
    return tickets.select(
        "ticket_id",
        "customer_id",
        "created_at",
        "is_escalated",
        "csat_score",
        "resolution_hours",
        col("severity").isin(*HIGH_SEVERITIES).alias("is_serious"),
    )


def select_invoice_facts(invoices: DataFrame) -> DataFrame:
    """Select the invoice columns needed for late and failed payment features."""
    return invoices.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "days_late",
        (col("status") == "Failed").alias("has_failed"),
    )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compute the row count, churn rate and sanity-check metrics for each snapshot."""
    return snapshots.groupBy("snapshot_date").agg(
        count("*").alias("accounts"),
        F.sum(LABEL).alias("leavers"),
        avg(LABEL).alias("base_rate"),
        avg("seat_utilisation").alias("avg_seat_utilisation"),
        avg("login_trend_pct").alias("avg_login_trend_pct"),
        F.sum("t90_tickets").alias("t90_tickets"),
        F.sum("p180_failed").alias("p180_failed"),
    )


def _estimate_snapshot_partitions(
    subscriptions: DataFrame, dates: Sequence[date]
) -> int | None:
    """Estimate the partition count for the snapshots, or return None to let Spark choose."""
    num_dates = len(set(dates))
    if (
        num_dates <= SNAPSHOT_COUNT_THRESHOLD
        or (num_cases := num_dates * subscriptions.count()) <= CASES_PER_TASK
    ):
        return None
    return max(
        estimate_partition_count(subscriptions.sparkSession, num_cases),
        math.ceil(num_cases / CASES_PER_TASK),
    )


def _maybe_repartition(
    rows: DataFrame, num_partitions: int | None, *key: str
) -> DataFrame:
    return rows.repartition(num_partitions, *key) if num_partitions else rows


def _lookback_filter(day: str, dates: Sequence[date], days: int) -> Column:
    """Build a scan predicate that spans the lookback windows of all snapshot dates."""
    return (col(day) > min(dates) - timedelta(days=days)) & (col(day) <= max(dates))


def _value_in_window(window: Column, column: str) -> Column:
    return when(window, col(column))


def _prepare_activity(
    rows: DataFrame,
    day: str,
    metric_specs: Mapping[str, tuple[Callable, Column]],
    daily: bool,
) -> DataFrame:
    """Select row-level metrics, or if ``daily``, pre-aggregate by day to bound rows per account."""
    if daily:
        agg_exprs = [
            agg_fn(expr).alias(name) for name, (agg_fn, expr) in metric_specs.items()
        ]
        return rows.groupBy("customer_id", day).agg(*agg_exprs)
    return rows.select(
        "customer_id",
        day,
        *[expr.alias(name) for name, (_, expr) in metric_specs.items()],
    )


def _aggregate_by_account(
    rows: DataFrame,
    day: str,
    dates: Sequence[date],
    days: int | None,
    measures: Mapping[str, Column],
    cases: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate rows per account and snapshot date over a lookback of ``days`` (None: unbounded).

    Every activity feature uses this function, which prevents future data leaking into a snapshot.
    Measures can select shorter windows using ``age_days``, the days from the row to the snapshot.
    If ``num_partitions`` is set, ``rows`` is first repartitioned by account, so each account must
    have few rows to avoid skew.
    """
    age = col("age_days")
    rows = _maybe_repartition(rows, num_partitions, "customer_id")
    if cases is None:
        snapshot_rows = rows.withColumn("snapshot_date", explode_dates(dates))
    else:
        snapshot_rows = rows.join(cases, "customer_id")
    lookback_rows = snapshot_rows.withColumn(
        "age_days", datediff("snapshot_date", day)
    ).filter(age >= 0 if days is None else age.between(0, days - 1))
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    if len(set(dates)) > 1:
        return lookback_rows.groupBy(*SNAPSHOT_KEY).agg(*agg_exprs)
    # Spark drops a constant date from the next join's keys; grouping by the same key avoids a shuffle.
    return lookback_rows.groupBy("customer_id").agg(
        explode_dates(dates).alias("snapshot_date"), *agg_exprs
    )


def _join_aggregates(accounts: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Left join aggregates to accounts, filling numeric nulls with 0 (``NEUTRAL_CSAT`` for CSAT)."""
    defaults = {
        name: NEUTRAL_CSAT if name.endswith("_csat") else 0
        for name, dtype in aggregates.dtypes
        if name not in SNAPSHOT_KEY and dtype != "date"
    }
    return accounts.join(aggregates, SNAPSHOT_KEY, "left").fillna(defaults)


def _with_ticket_features(
    accounts: DataFrame,
    tickets: DataFrame,
    dates: Sequence[date],
    days: int,
    extra_measures: Mapping[str, Column],
    cases: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    lookback_tickets = tickets.filter(_lookback_filter("created_at", dates, days))
    deduplicated = _maybe_repartition(
        deduplicate_by_key(select_ticket_facts(lookback_tickets), ["ticket_id"]),
        num_partitions,
        "ticket_id",
    )
    metrics = {
        "tickets": lit(1),
        "serious": col("is_serious").cast("int"),
        "escalated": col("is_escalated"),
        "csat": col("csat_score"),
        "ratings": col("csat_score").isNotNull().cast("int"),
        "hours": col("resolution_hours"),
        "resolved": col("resolution_hours").isNotNull().cast("int"),
    }
    is_recent = col("age_days") < RECENT_SUPPORT_LOOKBACK_DAYS
    recent_sums = {name: F.sum(_value_in_window(is_recent, name)) for name in metrics}
    measures = {
        "t90_tickets": recent_sums["tickets"],
        "t90_high_sev": recent_sums["serious"],
        "t90_escalations": recent_sums["escalated"],
        "t90_avg_csat": ratio(recent_sums["csat"], recent_sums["ratings"]),
        "t90_avg_resolution_h": ratio(recent_sums["hours"], recent_sums["resolved"]),
        **extra_measures,
    }
    metric_specs = {name: (F.sum, expr) for name, expr in metrics.items()}
    activity = _prepare_activity(
        deduplicated,
        "created_at",
        metric_specs,
        daily=cases is not None or bool(num_partitions),
    )
    aggregates = _aggregate_by_account(
        activity, "created_at", dates, days, measures, cases, num_partitions
    )
    tickets_per_seat = col("t90_tickets") / at_least_one("seats_licensed")
    return _join_aggregates(accounts, aggregates).withColumn(
        "tickets_per_seat_90d", tickets_per_seat
    )


def _monthly_usage_struct() -> Column:
    return struct(
        "month_start",
        "logins",
        "active_days",
        "seats_active",
        "features_used",
        "api_calls",
    )


def _select_usage_months(usage: DataFrame, months: Column) -> DataFrame:
    """Return the rows collected per account by the ``months`` aggregate, partitioned by account.

    An account has one distinct row per calendar month, so the collected set stays small. Collecting
    it deduplicates the rows and is the only shuffle usage needs, regardless of the number of dates.
    """
    usage_by_account = usage.groupBy("customer_id").agg(months.alias("months"))
    return usage_by_account.select("customer_id", inline_outer("months"))


def _aggregate_usage_history(
    usage: DataFrame,
    dates: Sequence[date],
    cases: DataFrame | None,
    num_partitions: int | None,
) -> DataFrame:
    """Aggregate two quarters of usage per account and date, plus the last active month of any age."""
    lookback_days = 2 * QUARTER_DAYS
    in_lookback = _lookback_filter("month_start", dates, lookback_days)
    recent_months = collect_set(when(in_lookback, _monthly_usage_struct()))
    last_active_before = F.max(
        when(~in_lookback & (col("logins") > 0), _monthly_usage_struct())
    )
    usage_history = usage.filter(col("month_start") <= max(dates))
    monthly_usage = _select_usage_months(
        usage_history, array_append(recent_months, last_active_before)
    )
    in_previous_quarter = col("age_days").between(QUARTER_DAYS, lookback_days - 1)
    measures = _engagement_measures() | {
        "previous_logins": F.sum(_value_in_window(in_previous_quarter, "logins")),
        "previous_seats_active": avg(
            _value_in_window(in_previous_quarter, "seats_active")
        ),
        "last_active_month": F.max(_value_in_window(col("logins") > 0, "month_start")),
    }
    return _aggregate_by_account(
        monthly_usage, "month_start", dates, None, measures, cases, num_partitions
    )


def _engagement_measures() -> dict[str, Column]:
    in_quarter = col("age_days") < QUARTER_DAYS
    in_month = col("age_days") < MONTH_DAYS
    return {
        "u3m_logins": F.sum(_value_in_window(in_quarter, "logins")),
        "u3m_active_days": F.sum(_value_in_window(in_quarter, "active_days")),
        "u3m_seats_active": avg(_value_in_window(in_quarter, "seats_active")),
        "u3m_features_used": avg(_value_in_window(in_quarter, "features_used")),
        "u3m_api_calls": F.sum(_value_in_window(in_quarter, "api_calls")),
        "u1m_logins": F.sum(_value_in_window(in_month, "logins")),
        "u1m_active_days": F.sum(_value_in_window(in_month, "active_days")),
        "u1m_seats_active": avg(_value_in_window(in_month, "seats_active")),
    }


def _engagement_ratios() -> dict[str, Column]:
    seats = at_least_one("seats_licensed")
    features_available = when(
        col("features_available").isNotNull(), at_least_one("features_available")
    )
    return {
        "seat_utilisation": clip(col("u3m_seats_active") / seats, 0, 1),
        "feature_adoption": clip(col("u3m_features_used") / features_available, 0, 1),
        "logins_per_seat_3m": col("u3m_logins") / seats,
        "active_day_rate_3m": clip(
            col("u3m_active_days") / WORKING_DAYS_PER_QUARTER, 0, 1
        ),
    }


def _momentum_features() -> dict[str, Column]:
    inactive_months = days_to_months(datediff("snapshot_date", "last_active_month"))
    return {
        "login_trend_pct": _relative_change(col("u3m_logins"), col("previous_logins")),
        "seat_trend_pct": _relative_change(
            col("u3m_seats_active"), col("previous_seats_active")
        ),
        "months_since_activity": least(inactive_months, lit(NEVER_ACTIVE_MONTHS)),
    }


def _relative_change(current: Column, previous: Column) -> Column:
    """Return the relative change clipped to [-1, 3], or 0 if there is no positive baseline."""
    return when(previous > 0, clip((current - previous) / previous, -1, 3)).otherwise(
        0.0
    )
