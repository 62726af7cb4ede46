"""Encode snapshot rows as numeric features for tree models.

String features are target encoded: each category maps to its churn rate in the training data,
smoothed towards the base rate when it is rare. This works at any cardinality, and null is its own
category. The rates are joined from a lookup table with one rate per fold model. To prevent target
leakage, an account's label is excluded from its own inputs and from the inputs of the model that is
calibrated on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    xxhash64,
)

from keepbook.operators.frames import unpivot_features
from keepbook.operators.skew import salted_left_join
from keepbook.sources.workspace import materialize

# Spark's tree models reject nulls. This is below every real value, so one split isolates them.
MISSING_SENTINEL = -1e30

# Smoothing strength: the number of pseudo-accounts at the base rate added to each category.
PRIOR_ACCOUNTS = 50

MAX_BROADCAST_CATEGORIES = 200_000


@dataclass(frozen=True)
class Encoding:
    """The model's ordered features, with target encoding statistics for the categorical ones.

    ``categories`` has one row per ``feature`` and ``value``, with per-fold counts of ``accounts``
    and ``leavers``. ``base_rates`` holds the out-of-fold churn rate for each fold.
    """

    features: Sequence[str]
    texts: Sequence[str]
    base_rates: Sequence[float]
    category_count: int
    categories: DataFrame

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        base_rates: Sequence[float],
    ) -> "Encoding":
        """Fit the encoding by counting total and churned accounts per category and ``fold``."""
        dtypes = dict(train_df.dtypes)
        string_cols = [name for name in features if dtypes[name] == "string"]
        fold_filters = [col("fold") == fold for fold in range(len(base_rates))]
        churned = col(label_col) == 1
        categories = materialize(
            unpivot_features(train_df, string_cols, "string", keep=["fold", label_col])
            .groupBy("feature", "value")
            .agg(
                array(*map(count_if, fold_filters)).alias("accounts"),
                array(*[count_if(in_fold & churned) for in_fold in fold_filters]).alias(
                    "leavers"
                ),
            )
        )
        return cls(
            list(features),
            string_cols,
            list(base_rates),
            categories.count(),
            categories,
        )

    @property
    def width(self) -> int:
        """The length of the ``inputs`` array."""
        return len(self.features) + len(self.texts) * (len(self.base_rates) - 1)

    def slots(self, fold: int) -> list[int]:
        """Return the index in ``inputs`` of each feature for the given fold's model."""
        fold_offset = len(self.features) + len(self.texts) * (fold - 1)
        return [
            (
                fold_offset + self.texts.index(name)
                if fold and name in self.texts
                else index
            )
            for index, name in enumerate(self.features)
        ]

    def encode(self, snapshot: DataFrame, fold_expr: str = "-1") -> DataFrame:
        """Add ``inputs``: the first fold's features as doubles, then the other folds' rates.

        For training data, pass the fold column as ``fold_expr`` to exclude each row's own fold
        from its rates.
        """
        if missing := [name for name in self.features if name not in snapshot.columns]:
            raise ValueError(
                f"The snapshot lacks the model's features {', '.join(missing)}."
            )
        df = snapshot
        for name in self.texts:
            df = self._with_rates(df, name, fold_expr)
        input_cols = {
            index: (
                self._rate(name, fold)
                if name in self.texts
                else encode_numeric_feature(col(name))
            )
            for fold in range(len(self.base_rates))
            for index, name in zip(self.slots(fold), self.features)
            if fold == 0 or name in self.texts
        }
        return df.select(*snapshot.columns, array(*input_cols.values()).alias("inputs"))

    def vector(self, fold: int) -> Column:
        """Assemble a fold's features from ``inputs`` into the ML vector column ``_vector``."""
        elements_sql = ", ".join(f"numbers[{index}]" for index in self.slots(fold))
        # The lambda stops Spark from fusing all folds into a method too long for the JIT compiler.
        fold_inputs = expr(
            f"transform(array(inputs), numbers -> array({elements_sql}))[0]"
        )
        metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        return array_to_vector(fold_inputs).alias("_vector", metadata=metadata)

    def _with_rates(self, df: DataFrame, feature: str, fold_expr: str) -> DataFrame:
        """Join the category rates, precomputed for each excluded fold and for no exclusion."""
        folds = range(len(self.base_rates))
        rate_arrays = [
            array(*[self._rate_without(n, excluded) for n in folds])
            for excluded in (-1, *folds)
        ]
        rates = self.categories.select(
            xxhash64("feature", "value").alias("_category"),
            array(*rate_arrays).alias("_rates"),
        )
        keyed = df.withColumn("_category", xxhash64(lit(feature), feature))
        if self.category_count <= MAX_BROADCAST_CATEGORIES:
            joined = keyed.join(broadcast(rates), "_category", "left")
        else:
            joined = materialize(
                salted_left_join(keyed, rates, ["_category"], ["customer_id"])
            )
        return joined.select(
            *df.columns, expr(f"_rates[{fold_expr} + 1]").alias(f"_{feature}")
        )

    def _rate_without(self, fold: int, row_fold: int) -> Column:
        other_folds = [
            n for n in range(len(self.base_rates)) if n not in (fold, row_fold)
        ]
        account_count, churn_count = (
            expr(" + ".join(f"{column}[{n}]" for n in other_folds))
            for column in ("accounts", "leavers")
        )
        return (churn_count + PRIOR_ACCOUNTS * self.base_rates[fold]) / (
            account_count + PRIOR_ACCOUNTS
        )

    def _rate(self, feature: str, fold: int) -> Column:
        default_rate = PRIOR_ACCOUNTS * self.base_rates[fold] / PRIOR_ACCOUNTS
        return coalesce(get(f"_{feature}", fold), lit(default_rate))


def encode_numeric_feature(column: Column) -> Column:
    """Cast a numeric feature to double, replacing nulls with ``MISSING_SENTINEL``."""
    return coalesce(column.cast("double"), lit(MISSING_SENTINEL))
