"""Monthly churn metrics.

To avoid a range join between subscriptions and months, each subscription is modeled as a start
event and an end event. One aggregation totals the events per month, and a running sum gives the
active accounts. Every window in this module operates on one row per calendar month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    monthname,
    sequence,
    struct,
    when,
)

from keepbook.functions.dates import (
    financial_year,
    month_index,
    month_start,
    quarter_name,
)
from keepbook.functions.numbers import (
    at_least_one,
    zero_if_null,
    percent,
    ratio,
    round_to_integer,
)


def aggregate_monthly_activity(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate active and churned accounts and unrounded MRR by month, filling any gaps.

    Months run from the first start to ``as_of`` or the last recorded date, whichever is later.
    ``last_end_month`` is the latest end month, treating open subscriptions as ending on ``as_of``.
    """
    as_of_month = lit(as_of.replace(day=1))
    intervals = subscriptions.groupBy(
        month_start("start_date").alias("first"), month_start("end_date").alias("last")
    ).agg(count("*").alias("accounts"), F.sum("mrr").alias("mrr"))
    # A subscription whose end month precedes its start month is never active but counts as churn.
    active_flag = (col("last").isNull() | (col("last") >= col("first"))).cast("int")
    events = intervals.select(
        "*",
        inline(
            array(
                _event_struct(col("first"), arrives=active_flag),
                _event_struct(col("last"), departs=active_flag, churns=1),
            )
        ),
    )
    monthly_changes = (
        events.filter(col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.min("first").alias("first"),
            F.max(coalesce("last", as_of_month)).alias("last"),
            *[
                F.sum(col(event) * col(metric)).alias(f"{event}_{metric}")
                for event in ("arrives", "departs", "churns")
                for metric in ("accounts", "mrr")
            ],
        )
    )
    month_window = Window.orderBy("month")
    global_window = Window.partitionBy()
    gap_fill_end = coalesce(
        add_months(lead("month").over(month_window), -1), greatest("month", as_of_month)
    )
    balances = monthly_changes.withColumns(
        {
            "first": F.min("first").over(global_window),
            "last": F.max("last").over(global_window),
            "quiet_until": gap_fill_end,
            **{
                f"closing_{metric}": F.sum(
                    col(f"arrives_{metric}") - col(f"departs_{metric}")
                ).over(month_window)
                for metric in ("accounts", "mrr")
            },
        }
    )
    months = balances.withColumn("month_start", _explode_months("month", "quiet_until"))

    def get_monthly_change(column: str) -> Column:
        return when(col("month_start") == col("month"), col(column)).otherwise(0)

    return months.filter(col("month_start") >= col("first")).select(
        "month_start",
        (col("closing_accounts") + get_monthly_change("departs_accounts")).alias(
            "active_accounts"
        ),
        (col("closing_mrr") + get_monthly_change("departs_mrr")).alias("active_mrr"),
        get_monthly_change("churns_accounts").alias("churned_accounts"),
        get_monthly_change("churns_mrr").alias("churned_mrr"),
        col("last").alias("last_end_month"),
    )


def compute_churn_rates(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute dashboard churn rates from unrounded sums, only for months with active accounts."""
    months = aggregate_monthly_activity(subscriptions, as_of).filter(
        (col("active_accounts") > 0) & (col("month_start") <= col("last_end_month"))
    )
    return months.select(
        "month_start",
        "active_accounts",
        round_to_integer("active_mrr").alias("active_mrr"),
        "churned_accounts",
        round_to_integer("churned_mrr").alias("churned_mrr"),
        percent("churned_accounts", "active_accounts", 2).alias("logo_churn_pct"),
        percent("churned_mrr", "active_mrr", 2).alias("revenue_churn_pct"),
    )


def build_monthly_fact(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build the BI fact table: every month through ``as_of``, no nulls, rates from rounded sums."""
    months = aggregate_monthly_activity(subscriptions, as_of).filter(
        col("month_start") <= as_of
    )
    rounded = months.select(
        col("month_start").alias("date_key"),
        "active_accounts",
        round_to_integer("active_mrr", half_even=True).alias("active_mrr"),
        "churned_accounts",
        round_to_integer("churned_mrr", half_even=True).alias("churned_mrr"),
    )
    return rounded.withColumns(
        {
            rate_column: percent(
                f"churned_{metric}", at_least_one(f"active_{metric}"), 2, half_even=True
            )
            for rate_column, metric in (
                ("logo_churn_pct", "accounts"),
                ("revenue_churn_pct", "mrr"),
            )
        }
    )


def build_month_dimension(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build calendar and financial-year attributes per month from the first start to ``as_of``."""
    first_month = subscriptions.agg(month_start(F.min("start_date")).alias("first"))
    months = first_month.filter(col("first") <= as_of).select(
        _explode_months("first", lit(as_of)).alias("date_key")
    )
    return months.select(
        "date_key",
        F.year("date_key").alias("year"),
        quarter_name("date_key").alias("quarter"),
        F.month("date_key").alias("month_no"),
        monthname("date_key").alias("month_name"),
        date_format("date_key", "yyyy-MM").alias("year_month"),
        financial_year("date_key").alias("fin_year"),
        (F.year("date_key") * 100 + F.month("date_key")).alias("month_sort"),
    )


def compute_period_churn_rates(monthly_fact: DataFrame) -> DataFrame:
    """Compute churn rates by quarter, year, financial year and overall, as ratios of monthly sums."""
    year = F.year("date_key").cast("string")
    periods = {
        "quarter": concat_ws("-", year, quarter_name("date_key")),
        "year": year,
        "fin_year": financial_year("date_key"),
        "all": lit("all"),
    }
    total_active = F.sum("active_accounts")
    total_churned = F.sum("churned_accounts")
    return (
        monthly_fact.withColumns(periods)
        .unpivot(monthly_fact.columns, list(periods), "period_kind", "period_name")
        .groupBy("period_kind", "period_name")
        .agg(
            count("*").cast("int").alias("months"),
            total_active.alias("account_months"),
            total_churned.alias("churned_accounts"),
            ratio(total_churned, total_active).alias("logo_churn_rate"),
            ratio(F.sum("churned_mrr"), F.sum("active_mrr")).alias(
                "revenue_churn_rate"
            ),
        )
    )


def compute_churn_trend(monthly_fact: DataFrame) -> DataFrame:
    """Compute the logo churn rate, its three-month moving average and month-over-month change."""
    month_window = Window.orderBy(month_index("date_key"))
    rate = ratio("churned_accounts", "active_accounts")
    previous_rate = lag(rate).over(month_window)
    change = when(
        coalesce(rate, previous_rate).isNotNull(),
        zero_if_null(rate) - zero_if_null(previous_rate),
    )
    return monthly_fact.select(
        "date_key",
        rate.alias("logo_churn_rate"),
        avg(rate).over(month_window.rangeBetween(-2, 0)).alias("avg_3m"),
        change.alias("change_vs_last_month"),
    )


def _event_struct(month: Column, arrives=0, departs=0, churns=0) -> Column:
    return struct(
        month.alias("month"),
        lit(arrives).alias("arrives"),
        lit(departs).alias("departs"),
        lit(churns).alias("churns"),
    )


def _explode_months(start: Column | str, end: Column | str) -> Column:
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))
