"""Forecast each symbol's volatility over the next 20 bars.

The model regresses log volatility on past volatility at several horizons, following Corsi, "A Simple
Approximate Long-Memory Model of Realized Volatility" (2009). Windows containing a bad print have
little predictive value, so extreme inputs are capped and flagged.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import VOLATILITY
from tickloom.features.prices import FeatureSet, compute_feature_columns
from tickloom.folders import materialized
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import with_columns, alias_expressions, ordered_window
from tickloom.functions.numbers import double, is_finite
from tickloom.sources.bars import SYMBOL_KEY

BARS_AHEAD = 20
FEATURES = FeatureSet([VOLATILITY], [5, BARS_AHEAD, 60, 250], known_at_open=True)

# Fall back to the next shorter horizon when there is not enough history.
INPUTS = {
    "week": "volatility_5",
    "current_volatility": "volatility_20",
    "quarter": "coalesce(volatility_60, volatility_20)",
    "year": "coalesce(volatility_250, volatility_60, volatility_20)",
}

# Offset added before taking logs, and the input cap, as multiples of median training volatility.
FLOOR, CAP = 0.1, 5


def model_inputs(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Return symbol, date and the ``INPUTS`` columns for every retained bar."""
    return compute_feature_columns(bars, dates, FEATURES).selectExpr(
        "symbol", "date", *alias_expressions(INPUTS)
    )


def examples(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Build examples whose ``target`` is the symbol's 20-bar volatility 20 bars later.

    Bars with a null current or target volatility are dropped.
    """
    labelled = with_columns(
        model_inputs(bars, dates),
        target=f"lead(current_volatility, {BARS_AHEAD}) {ordered_window(SYMBOL_KEY)}",
        target_date=f"lead(date, {BARS_AHEAD}) {ordered_window(SYMBOL_KEY)}",
    )
    return labelled.filter("current_volatility IS NOT NULL AND target IS NOT NULL")


def train(train_df: DataFrame, model_path: str) -> bool:
    """Fit the scaling and regression pipeline and save it to a new folder.

    Returns False if there are no usable training examples.
    """
    train_df = train_df.filter(is_finite("target"))
    n_examples, median_target = train_df.selectExpr(
        "count(*)", "coalesce(percentile_approx(nullif(target, 0), 0.5, 1000), 1)"
    ).first()
    if n_examples == 0:
        return False
    floor = double(FLOOR * median_target)
    cap = double(CAP * median_target)
    feature_exprs = {
        f"{name}_log": f"ln(least({name}, {cap}) + {floor})" for name in INPUTS
    }
    feature_exprs |= {
        f"{name}_capped": f"if({name} > {cap}, 1D, 0D)" for name in INPUTS
    }
    label = f"ln(target + {floor}) AS label"
    forecast = f"greatest(exp(least(prediction, 700)) - {floor}, 0) AS forecast"
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(alias_expressions(feature_exprs))} FROM __THIS__"
        ),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
        SQLTransformer(statement=f"SELECT *, {forecast} FROM __THIS__"),
    ]
    Pipeline(stages=stages).fit(train_df.selectExpr(*INPUTS, label)).save(model_path)
    return True


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's forecast from ``INPUTS``, dropping rows with no current volatility."""
    valid_df = df.filter("current_volatility IS NOT NULL")
    return (
        PipelineModel.load(model_path)
        .transform(valid_df)
        .select(*df.columns, "forecast")
    )


def backtest(
    bars: DataFrame, dates: RunDates, split_date: date, model_path: str
) -> DataFrame:
    """Train on targets known before ``split_date`` and forecast the days on or after it."""
    examples_df = materialized(examples(bars, dates))
    test_df = examples_df.filter(f"date >= {date_literal(split_date)}")
    output_columns = ["symbol", "date", "current_volatility", "target"]
    if train(
        examples_df.filter(f"target_date < {date_literal(split_date)}"), model_path
    ):
        return score(test_df, model_path).select(*output_columns, "forecast")
    return test_df.selectExpr(*output_columns, "current_volatility AS forecast")
