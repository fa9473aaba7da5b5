"""Jobs that fit a model and apply it."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barsmith.models.bad_ticks import fit_tick_model, score_ticks, tick_features
from barsmith.models.range_forecast import RangeModel, forecast_errors, range_features
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def forecast_ranges(market: Market, out: str, cutoff: dt.datetime | str) -> DataFrame:
    """Fit on daily bars before ``cutoff`` and write later range forecasts to ``<out>/forecasts``.

    The weights and the holdout errors of the model and baseline are written to ``<out>/errors``.
    """
    features = materialize(range_features(market.bars), "ranges")
    model = RangeModel.fit(features, cutoff)
    forecasts = overwrite_table(model.predict(features, cutoff), f"{out}/forecasts")
    errors = forecast_errors(forecasts).withColumn("weights", lit(list(model.weights)))
    log.info(
        "range forecast: %s", overwrite_table(errors, f"{out}/errors").first().asDict()
    )
    return forecasts


def score_trades(market: Market, out: str) -> DataFrame:
    """Fit an anomaly model and score all trades, writing ``<out>/model`` and ``<out>/scores``."""
    features = materialize(
        tick_features(market.ticks, market.sessions, market.splits), "features"
    )
    model = overwrite_table(fit_tick_model(features), f"{out}/model")
    return overwrite_table(score_ticks(features, model), f"{out}/scores")
