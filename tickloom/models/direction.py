"""Logistic regression that predicts whether the next opening price will be higher."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import PRICE_TO_MEAN, RSI, TREND, VOLATILITY
from tickloom.features.prices import FeatureSet, compute_feature_columns, with_next_bar
from tickloom.folders import materialized
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import with_columns
from tickloom.functions.numbers import double

FEATURES = FeatureSet(
    [PRICE_TO_MEAN, TREND, VOLATILITY, RSI], [2, 5, 20, 60], known_at_open=True
)

# Each input is scaled to [-1, 1], and missing values are imputed with the neutral value 0.
# tanh keeps bad prints and infinities from dominating the fit.
INPUTS = (
    *(
        f"tanh(trend_{horizon} / (2 * sqrt({horizon})))"
        for horizon in FEATURES.horizons
    ),
    "tanh((price_to_mean_5 - 1) * 50)",
    "rsi_20 / 50 - 1",
    "double(volatility_2 = 0)",
    "double(volatility_20 = 0)",
)

_CERTAINTY_MARGIN = 1e-9


def model_inputs(
    bars: DataFrame, dates: RunDates, carry: Sequence[str] = ()
) -> DataFrame:
    """Return symbol, date, the ``carry`` columns and an ``inputs`` array for every retained bar."""
    input_exprs = ", ".join(f"coalesce({expr}, 0D)" for expr in INPUTS)
    features = compute_feature_columns(bars, dates, FEATURES, carry=carry)
    return features.selectExpr(
        "symbol", "date", *carry, f"array({input_exprs}) AS inputs"
    )


def examples(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Build labelled examples from bars where both the current and the next open are present.

    Returns symbol, date, next_date, inputs and label.
    """
    features = model_inputs(
        with_next_bar(bars), dates, ["open_price", "next_open", "next_date"]
    )
    labelled = with_columns(features, label="int(next_open > open_price)").drop(
        "open_price", "next_open"
    )
    return labelled.filter("label IS NOT NULL")


def train(train_df: DataFrame, model_path: str) -> bool:
    """Fit a model and save it to a new folder. Return False if either class is missing."""
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return False
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5)
    model = estimator.fit(
        train_df.select("label", array_to_vector("inputs").alias("features"))
    )
    model.save(model_path)
    return True


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``inputs`` with the saved model's ``probability`` of a rise, clipped to (0, 1)."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(df.withColumn("features", array_to_vector("inputs")))
    with_probabilities = scored.withColumn("chances", vector_to_array("probability"))
    epsilon = double(_CERTAINTY_MARGIN)
    clipped_probability = (
        f"least(greatest(chances[1], {epsilon}), 1 - {epsilon}) AS probability"
    )
    return with_probabilities.selectExpr(*df.columns, clipped_probability).drop(
        "inputs"
    )


def backtest(
    bars: DataFrame, dates: RunDates, split_date: date, model_path: str
) -> DataFrame:
    """Train on outcomes known before ``split_date`` and score the days on or after it."""
    examples_df = materialized(examples(bars, dates))
    test_df = examples_df.filter(f"date >= {date_literal(split_date)}").drop(
        "next_date"
    )
    if train(examples_df.filter(f"next_date < {date_literal(split_date)}"), model_path):
        return score(test_df, model_path)
    return test_df.selectExpr("symbol", "date", "label", "0.5D AS probability")
