"""Shared feature engineering, model fitting and evaluation utilities for the forecasts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from shelfspark.operators.skew import salted_join
from shelfspark.operators.tables import summarise

# Hashing categorical features into a fixed-size vector keeps the model size constant and handles unseen values.
NUM_HASHED_FEATURES = 512

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """Predictions for the period after the cut-off and their evaluation scores (``None`` with no rows to evaluate)."""

    name: str
    predictions: DataFrame
    scores: dict[str, float | None]

    def __post_init__(self) -> None:
        logger.info("%s: %s", self.name, self.scores)


def with_target_statistics(
    examples: DataFrame, keys: Sequence[str], unique_key: str
) -> DataFrame:
    """Add the ``past_count`` and ``past_sum`` of ``label`` over the training examples with the same keys.

    Training examples use leave-one-out statistics to prevent target leakage.
    Examples with a null key get zero for both. Null and hot keys are salted by ``unique_key`` to avoid join skew.
    """
    key_stats = summarise(
        examples.filter("training"),
        *keys,
        record_count="count(*)",
        record_sum="sum(label)"
    )
    return salted_join(examples, key_stats, keys, by=unique_key).selectExpr(
        "* EXCEPT (record_count, record_sum)",
        "coalesce(record_count - int(training), 0) AS past_count",
        "coalesce(record_sum - if(training, label, 0), 0) AS past_sum",
    )


def fit_and_predict(
    model: GeneralizedLinearRegression,
    train_df: DataFrame,
    test_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit ``model`` to the ``label`` column of ``train_df`` and return ``test_df`` with a ``prediction`` column."""

    def with_features(df: DataFrame) -> DataFrame:
        input_cols = list(numeric_cols)
        if categorical_cols:
            hasher = FeatureHasher(
                numFeatures=NUM_HASHED_FEATURES,
                inputCols=list(categorical_cols),
                outputCol="hashed",
            )
            df = hasher.setCategoricalCols(list(categorical_cols)).transform(df)
            input_cols.append("hashed")
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)

    return model.fit(with_features(train_df)).transform(with_features(test_df))
