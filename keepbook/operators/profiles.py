"""Feature distributions: healthy baseline values and drift detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from keepbook.drivers import DRIVER_FEATURES, DRIVERS
from keepbook.functions.lookups import map_lookup
from keepbook.functions.numbers import at_least_one, floor_div, zero_if_null
from keepbook.operators.features import FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES
from keepbook.operators.frames import unpivot_features, create_small_df
from keepbook.operators.ranking import exact_quantiles, with_running_sums

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001
PSI_ALERT_THRESHOLD = 0.2


def healthy_values(snapshot: DataFrame) -> DataFrame:
    """Compute each driver's healthy value as an exact quantile over the snapshot's accounts."""
    level = map_lookup(
        "feature", {driver.feature: driver.healthy_quantile for driver in DRIVERS}
    )
    values = unpivot_features(snapshot, DRIVER_FEATURES, "double")
    drivers = create_small_df(
        snapshot.sparkSession,
        [
            (driver.feature, driver.healthy_quantile, driver.higher_is_worse)
            for driver in DRIVERS
        ],
        "feature string, quantile_level double, higher_is_worse boolean",
    )
    quantiles = exact_quantiles(values, ["feature"], "value", level)
    return drivers.join(broadcast(quantiles), "feature", "left").select(
        *drivers.columns,
        zero_if_null("count").alias("accounts"),
        col("quantile").alias("healthy_value"),
    )


def sketched_healthy_values(snapshot: DataFrame) -> DataFrame:
    """Approximate the healthy values with mergeable quantile sketches, in one pass with no sort."""
    driver_structs = [
        struct(
            lit(driver.feature).alias("feature"),
            lit(driver.healthy_quantile).alias("quantile_level"),
            count(driver.feature).alias("accounts"),
            percentile_approx(
                col(driver.feature).cast("double"),
                driver.healthy_quantile,
                SKETCH_ACCURACY,
            ).alias("healthy_value"),
        )
        for driver in DRIVERS
    ]
    return snapshot.agg(array(*driver_structs).alias("drivers")).select(
        inline_outer("drivers")
    )


def compute_psi(snapshots: DataFrame, base: date, current: date) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two snapshot dates.

    Categorical features get one bin per value, numeric features are binned at the base snapshot's
    exact deciles, and nulls get their own bin. ``snapshots`` is scanned three times, so pass a
    stored or materialized DataFrame.
    """
    tagged = snapshots.withColumns(
        {
            "base": col("snapshot_date") == base,
            "current": col("snapshot_date") == current,
        }
    ).filter(col("base") | col("current"))
    count_exprs = [count_if(period).alias(period) for period in ("base", "current")]
    row_counts = tagged.agg(*count_exprs).first()

    def count_values(features: list[str], data_type: str) -> DataFrame:
        values = unpivot_features(tagged, features, data_type, keep=["base", "current"])
        return values.groupBy("feature", "value").agg(*count_exprs)

    bins = count_values(CATEGORICAL_FEATURES, "string").drop("value")
    bins = bins.unionByName(_decile_bins(count_values(NUMERIC_FEATURES, "double")))
    expected, actual = (
        greatest(col(period) / max(row_counts[period], 1), lit(MIN_BIN_SHARE))
        for period in ("base", "current")
    )
    psi = when(
        lit(min(row_counts) > 0), F.sum((actual - expected) * log(actual / expected))
    )
    drift = bins.groupBy("feature").agg(
        count("*").cast("int").alias("bins"), psi.alias("psi")
    )
    names = create_small_df(
        snapshots.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return names.join(broadcast(drift), "feature", "left").select(
        "feature",
        zero_if_null("bins").alias("bins"),
        "psi",
        (col("psi") > PSI_ALERT_THRESHOLD).alias("drifted"),
    )


def _decile_bins(value_counts: DataFrame) -> DataFrame:
    """Sum value counts per bin. A value's bin is the number of base deciles strictly below it."""
    sum_exprs = [F.sum(period).alias(period) for period in ("base", "current")]
    # Round to merge values that differ only by floating-point noise.
    rounded = value_counts.groupBy("feature", F.round("value", 9).alias("value")).agg(
        *sum_exprs
    )
    is_not_null = col("value").isNotNull()
    counts = rounded.withColumn("known", when(is_not_null, col("base")).otherwise(0))
    count_below = col("running_known") - col("known")
    deciles_below = floor_div(count_below * DRIFT_BINS, at_least_one("total_known"))
    bin_index = when(is_not_null, least(deciles_below, lit(DRIFT_BINS - 1))).alias(
        "bin"
    )
    cumulative = with_running_sums(counts, ["feature"], ["value"], ["known"])
    return cumulative.groupBy("feature", bin_index).agg(*sum_exprs).drop("bin")
