"""Analysis of score history across scoring runs."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from keepbook.functions.lookups import position_in
from keepbook.functions.risk import BANDS, MONEY_SUM_TYPE, is_at_risk, risk_band
from keepbook.operators.book import with_customer
from keepbook.settings import AT_RISK_THRESHOLD

# 2**14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14

RECENT_RUNS_DDL = (
    "customer_id bigint, runs bigint, "
    "history array<struct<scored_at:date,churn_score:decimal(6,4)>>"
)


def to_single_run_histories(model_scores: DataFrame) -> DataFrame:
    """Wrap each deduplicated score in a single-run history, as input to :func:`recent_runs`."""
    history = array(struct("scored_at", "churn_score")).alias("history")
    return model_scores.select(
        "customer_id", lit(1).cast("bigint").alias("runs"), history
    )


def recent_runs(
    histories: DataFrame, key: Sequence[str], threshold: Decimal = AT_RISK_THRESHOLD
) -> DataFrame:
    """Merge each account's histories into a total count of ``runs`` and a pruned ``history``.

    Retains the latest two runs and all runs back to the most recent one below the threshold.
    Pruning is safe because a late-arriving run cannot make an older run relevant again.
    """
    latest_first = sort_array(flatten(collect_list("history")), asc=False)
    merged = histories.groupBy(*key).agg(
        F.sum("runs").alias("runs"), latest_first.alias("history")
    )
    num_retained = greatest(_at_risk_streak(threshold) + 1, lit(2))
    return merged.withColumn("history", F.slice("history", 1, num_retained))


def compute_account_states(
    histories: DataFrame, threshold: Decimal = AT_RISK_THRESHOLD
) -> DataFrame:
    """Derive the latest risk, previous risk and at-risk start date from :func:`recent_runs`."""
    latest = get("history", 0)
    previous = get("history", 1)
    return histories.withColumn("streak", _at_risk_streak(threshold)).select(
        "customer_id",
        "runs",
        latest.scored_at.alias("scored_at"),
        latest.churn_score.alias("churn_score"),
        risk_band(latest.churn_score).alias("risk_band"),
        previous.churn_score.alias("previous_score"),
        risk_band(previous.churn_score).alias("previous_band"),
        (col("streak") == 1).alias("newly_at_risk"),
        get("history", col("streak") - 1).scored_at.alias("at_risk_since"),
    )


def _at_risk_streak(threshold: Decimal) -> Column:
    """Count the consecutive at-risk runs in ``history``, starting from the latest."""
    at_risk = transform("history", lambda run: is_at_risk(threshold, run.churn_score))
    return array_position(array_append(at_risk, False), False).cast("int") - 1


def get_run_dates(model_scores: DataFrame) -> list[date]:
    """Return the dates of all scoring runs, oldest first."""
    return sorted(
        row.scored_at for row in model_scores.select("scored_at").distinct().collect()
    )


def compute_band_transitions(
    history: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Aggregate accounts and revenue by band transition between consecutive ``run_dates``.

    The band is null for a run in which the account was not scored. Each row of ``history`` ends
    one transition and starts the next, so a single aggregation pairs them. A run's
    ``revenue_at_risk_change`` values sum to the change in its total revenue at risk.
    """
    dates = lit(list(run_dates)).cast("array<date>")
    is_start = col("starts_move")
    revenue_at_risk = col("revenue_at_risk")
    to_run_index = array_position(dates, col("scored_at")).cast("int") + is_start.cast(
        "int"
    )
    transitions = (
        history.withColumn("starts_move", explode(lit([True, False])))
        .filter(to_run_index.between(2, len(run_dates)))
        .groupBy("customer_id", element_at(dates, to_run_index).alias("scored_at"))
        .agg(
            F.max(when(is_start, position_in(BANDS, "risk_band"))).alias("from_band"),
            F.max(when(~is_start, position_in(BANDS, "risk_band"))).alias("to_band"),
            F.max("arr").alias("arr"),
            F.sum(when(is_start, -revenue_at_risk).otherwise(revenue_at_risk)).alias(
                "change"
            ),
        )
    )
    bands = [
        get(lit(list(BANDS)), col(c) - 1).alias(c) for c in ("from_band", "to_band")
    ]
    return transitions.groupBy("scored_at", *bands).agg(
        count("*").alias("accounts"),
        F.sum("arr").cast(MONEY_SUM_TYPE).alias("arr"),
        F.sum("change").cast(MONEY_SUM_TYPE).alias("revenue_at_risk_change"),
    )


def approx_distinct_accounts(
    model_scores: DataFrame,
    customers: DataFrame,
    threshold: Decimal = AT_RISK_THRESHOLD,
) -> DataFrame:
    """Estimate distinct counts of scored and ever-at-risk accounts by segment and quarter.

    HyperLogLog sketches are built at the finest grain and merged to produce the subtotals.
    """
    id_exprs = {
        "scored_customers": col("customer_id"),
        "at_risk_customers": when(
            is_at_risk(threshold, "churn_score"), col("customer_id")
        ),
    }
    sketches = (
        with_customer(model_scores, customers, "segment")
        .groupBy("segment", trunc("scored_at", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("score_rows"),
            *[
                hll_sketch_agg(ids, HLL_LG_CONFIG_K).alias(name)
                for name, ids in id_exprs.items()
            ],
        )
    )
    cube = sketches.cube("segment", "quarter_start").agg(
        grouping_id().cast("int").alias("grouping_level"),
        F.sum("score_rows").alias("score_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_exprs],
    )
    return cube.select(
        "grouping_level", "segment", "quarter_start", "score_rows", *id_exprs
    )
