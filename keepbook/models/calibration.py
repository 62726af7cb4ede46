"""Isotonic calibration of model scores to observed churn rates."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from keepbook.operators.evaluation import count_by_score


def fit_calibration(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit a non-decreasing (isotonic) regression of the label on ``score``.

    Tied scores are aggregated into one weighted point, so even a large tie takes a single row.
    """
    rates_by_score = count_by_score(predictions).select(
        col("score").cast("double").alias("_score"),
        (col("leavers") / col("accounts")).alias("rate"),
        "accounts",
    )
    regression = IsotonicRegression(
        featuresCol="_score",
        labelCol="rate",
        weightCol="accounts",
        predictionCol="_calibrated",
    )
    return regression.fit(rates_by_score)


def calibrate(
    df: DataFrame, calibration: IsotonicRegressionModel, score: Column, output_col: str
) -> DataFrame:
    """Add the calibrated ``score`` as ``output_col``; null if the calibration was fit on no rows."""
    if len(calibration.boundaries) == 0:
        return df.withColumn(output_col, lit(None).cast("double"))
    calibrated = calibration.transform(df.withColumn("_score", score.cast("double")))
    return calibrated.withColumnRenamed("_calibrated", output_col).drop("_score")
