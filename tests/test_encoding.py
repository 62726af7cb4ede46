"""Tests for tree model feature encoding and the cost of selecting each fold's inputs."""

import pytest
from keepbook.models.encoding import PRIOR_ACCOUNTS, Encoding
from keepbook.operators.features import LABEL

BASE_RATES = [0.1, 0.2, 0.3, 0.7]

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.mark.parametrize("own_fold", ["-1", "fold"])
def test_target_encoding_excludes_model_fold_and_account_fold(spark, own_fold):
    ddl = "customer_id bigint, kind string, fold int, gone int"
    train_rows = [
        (n, ["a", "b", None][n % 3], n % 4, int(n % 5 == 0)) for n in range(50)
    ]
    encoding = Encoding.learn(
        spark.createDataFrame(train_rows, ddl), ["kind"], "gone", BASE_RATES
    )
    accounts_df = spark.createDataFrame([*train_rows, (50, "unseen", 0, 0)], ddl)
    encoded = encoding.encode(accounts_df, own_fold).collect()
    assert len(encoded) == 51
    for account in encoded:
        for model_fold, base_rate in enumerate(BASE_RATES):
            excluded_folds = model_fold, account.asDict().get(own_fold)
            category_rows = [
                (fold, label)
                for _, kind, fold, label in train_rows
                if kind == account.kind
            ]
            labels = [
                label for fold, label in category_rows if fold not in excluded_folds
            ]
            expected = (sum(labels) + PRIOR_ACCOUNTS * base_rate) / (
                len(labels) + PRIOR_ACCOUNTS
            )
            assert account.inputs[model_fold] == expected
