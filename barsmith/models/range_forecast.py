"""Forecast a symbol's next daily range, ln(high / low).

The model is a heterogeneous autoregression (Corsi, 2009) on the last day, week and month, pooled
over all symbols. It is fitted on the square root of the range, whose distribution is nearly
symmetric, so the least-squares fit approximates the median, which minimises absolute error.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lag, lit, sqrt

from barsmith.functions.numbers import all_finite
from barsmith.functions.times import moment
from barsmith.intervals import Interval
from barsmith.operators.saved import filter_by_interval, latest_versions
from barsmith.plans.ordered import OrderedGroups

HORIZONS = (1, 5, 22)
MIN_PRIOR_BARS = 5

_TERMS = ("1D", *(f"root_{horizon}" for horizon in HORIZONS))
# Without data the forecast is the unweighted mean of the horizons. Ridge regularization shrinks the
# fit towards this prior with the weight of a few dozen bars, and keeps the system non-singular.
_PRIOR = (0.0, *(1 / len(HORIZONS) for _ in HORIZONS))
_REGULARIZATION_STRENGTH = 0.02


@dataclass(frozen=True)
class RangeModel:
    """A linear model whose ``weights`` are an intercept followed by one weight per horizon."""

    weights: tuple[float, ...] = _PRIOR

    @classmethod
    def fit(cls, features: DataFrame, cutoff: dt.datetime | str) -> RangeModel:
        """Fit on the bars before ``cutoff``. Spark aggregates the normal equations in one pass."""
        sum_exprs = (
            f"coalesce(sum({row_term} * {column_term}), 0)"
            for row_term in _TERMS
            for column_term in (*_TERMS, "sqrt(actual)")
        )
        training = features.where(col("datetime") < moment(cutoff))
        equations = np.reshape(
            training.selectExpr(*sum_exprs).first(), (len(_TERMS), -1)
        )
        weights = np.linalg.solve(
            equations[:, :-1] + _REGULARIZATION_STRENGTH * np.eye(len(_TERMS)),
            equations[:, -1] + _REGULARIZATION_STRENGTH * np.array(_PRIOR),
        )
        # Round off floating-point noise from the non-deterministic merge order of partial sums.
        return cls(tuple(weights.round(6).tolist()))

    def predict(self, features: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
        """Return ``predicted``, ``actual`` and ``baseline`` for the bars at or after ``cutoff``."""
        root = sum(
            weight * expr(term)
            for weight, term in zip(self.weights, _TERMS, strict=True)
        )
        predicted = F.pow(greatest(root, lit(0.0)), 2)
        return features.where(col("datetime") >= moment(cutoff)).select(
            "symbol", "datetime", "actual", "baseline", predicted.alias("predicted")
        )


def range_features(bars: DataFrame) -> DataFrame:
    """Compute each daily bar's ``actual`` range and lagged features from earlier bars only.

    ``baseline`` is the previous range, the naive forecast that the model is evaluated against.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "baseline": lag("actual").over(window),
            "seasoned": lag("actual", MIN_PRIOR_BARS).over(window).isNotNull(),
            **{
                f"root_{horizon}": avg(sqrt("actual")).over(
                    window.rowsBetween(-horizon, -1)
                )
                for horizon in HORIZONS
            },
        }

    daily_bars = filter_by_interval(bars, Interval.daily)
    ranges = (
        latest_versions(daily_bars)
        .where(all_finite("high", "low") & expr("high >= low AND low > 0"))
        .selectExpr("symbol", "datetime", "ln(high / low) AS actual")
    )
    series = OrderedGroups.of(ranges, ["symbol"], ["datetime"], sized_by=daily_bars)
    return (
        series.with_nearby(build_lag_features, before=max(HORIZONS))
        .rows()
        .where("seasoned")
        .drop("seasoned")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline."""
    return forecasts.selectExpr(
        "count(*) AS bar_count",
        "avg(abs(predicted - actual)) AS model_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
