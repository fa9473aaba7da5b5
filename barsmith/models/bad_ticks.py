"""Anomaly scoring for trades, based on how unlikely their price or size is for their symbol.

A score is the negative base-10 logarithm of a tail probability: 5 means that about one valid
trade in 100,000 would be at least as extreme. Prices and sizes are split-adjusted to current share
units, so that a stock split is not mistaken for an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lag,
    least,
    lit,
    sort_array,
    sqrt,
    when,
)

from barsmith.functions.numbers import is_finite
from barsmith.functions.times import epoch_micros
from barsmith.operators.sessions import in_regular_hours, with_session
from barsmith.operators.splits import split_factor, collect_split_history
from barsmith.operators.ticks import distinct_ticks, is_valid_tick
from barsmith.plans.joins import broadcast_if_small, lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.sources.scratch import materialize

REVIEW_SCORE = 5.0
MAX_SCORE = 99.0

_NEIGHBOURS = 2
# Noise dominates price differences for gaps up to about this many seconds, diffusion beyond that.
_NOISE_SECONDS = 60
# Cap each neighbour's time scale factor at this multiple of the second-smallest factor.
_MAX_LEEWAY = 5
# Lower bounds for symbols with a constant price or trade size.
_MIN_MOVE = 1e-4
_MIN_SIZE_SPREAD = 1.0
# Trade count at which a symbol's statistics and its exchange's prior have equal weight.
_PRIOR_TRADES = 10
_MODEL_KEY = ["symbol", "regular"]


def tick_features(
    ticks: DataFrame, sessions: DataFrame, splits: DataFrame
) -> DataFrame:
    """Deduplicate ticks, compute ``move`` and ``log_size``, and flag invalid ticks as ``broken``.

    ``move`` is the second-smallest time-scaled log-price distance to the four neighbouring trades.
    A valid trade stays close to two of its neighbours even when it is adjacent to a bad tick.
    """
    is_valid = is_valid_tick() & (col("price") > 0)
    session_ticks = with_session(
        ticks.where(is_valid), sessions, extended=True, how="left"
    )
    factor = split_factor(expr("coalesce(trade_date, date(ts))"))
    tick_columns = ("symbol", "exchange", "seq", "ts", "price", "size")
    trades = (
        lookup_join(
            session_ticks,
            collect_split_history(splits),
            ["symbol"],
            "left",
            sized_by=ticks,
        )
        .withColumn("factor", factor)
        .select(
            *tick_columns,
            coalesce(in_regular_hours(col("ts")), lit(False)).alias("regular"),
            (epoch_micros(col("ts")) / 1e6).alias("second"),
            expr("ln(price / factor) AS log_price"),
            when(is_finite("size"), expr("ln(size * factor)")).alias("log_size"),
        )
    )
    features = (
        OrderedGroups.of(
            trades, ["symbol"], ["ts", "seq"], sized_by=ticks, drop_copies=True
        )
        .with_nearby(_neighbour_distances, before=_NEIGHBOURS, after=_NEIGHBOURS)
        .rows()
        .selectExpr(
            *tick_columns,
            "regular",
            "nullif(if(moves[2] < double('inf'), moves[1], moves[0]), double('inf')) AS move",
            "log_size",
            "coalesce(size < 0 OR size >= double('inf'), false) AS broken",
        )
    )
    invalid = distinct_ticks(ticks.where(~is_valid)).selectExpr(
        *tick_columns, "true AS broken"
    )
    return features.unionByName(invalid, allowMissingColumns=True)


def fit_tick_model(features: DataFrame) -> DataFrame:
    """Estimate each symbol's typical price move and trade size, in and outside regular hours.

    Percentiles are robust to the outliers being detected. They are computed over rounded
    logarithms, so the aggregation state is a small histogram that merges exactly. Estimates for
    thinly traded symbols are shrunk towards their exchange's average.
    """
    symbol_stats = materialize(
        features.where("NOT broken")
        .groupBy("exchange", *_MODEL_KEY)
        .agg(
            expr("count(*) AS trades"),
            expr(
                f"percentile(rint(10 * ln(greatest(move, {_MIN_MOVE}))), 0.9)"
                " FILTER (WHERE move IS NOT NULL) / 10 AS log_move"
            ),
            expr("percentile(rint(10 * log_size) + 0D, array(0.5, 0.9)) AS sizes"),
        )
        .selectExpr(
            "*",
            "sizes[0] / 10 AS size_centre",
            "(sizes[1] - sizes[0]) / 10 AS size_spread",
        )
    )
    metrics = ("log_move", "size_centre", "size_spread")
    exchange_priors = symbol_stats.groupBy("exchange").agg(
        *(
            expr(f"double(avg(cast({name} AS decimal(9, 3)))) AS usual_{name}")
            for name in metrics
        )
    )
    shrinkage_exprs = (
        f"coalesce((trades * {name} + {_PRIOR_TRADES} * usual_{name}) / (trades + {_PRIOR_TRADES}),"
        f" usual_{name}) AS {name}"
        for name in metrics
    )
    return symbol_stats.join(
        broadcast_if_small(exchange_priors), "exchange"
    ).selectExpr(*_MODEL_KEY, "trades", *shrinkage_exprs)


def score_ticks(features: DataFrame, model: DataFrame) -> DataFrame:
    """Compute ``price_score``, ``size_score`` and the overall ``score`` for each tick.

    ``review_reason`` is ``broken``, ``price`` or ``size`` for ticks flagged for review, else null.
    Price moves are assumed to have an inverse-cubic tail and sizes a log-normal one. Only the upper
    tail of the size distribution is scored.
    """
    # Calibrate both tails to the fitted 90th percentile (z = 1.2816 for the standard normal).
    price_score = "log10(1 + 9 * pow(move / exp(log_move), 3))"
    size_z = (
        f"1.2816 * (log_size - size_centre) / greatest(size_spread, {_MIN_SIZE_SPREAD})"
    )
    # Lin's (1989) approximation of the normal tail.
    size_score = "if(z < 0, 0, log10(2) + (0.717 * z + 0.416 * z * z) / ln(10))"
    score = f"if(broken, {MAX_SCORE}, least(greatest(price_score, size_score, 0), {MAX_SCORE}))"
    reason = f"""
        CASE WHEN broken THEN 'broken'
             WHEN price_score >= {REVIEW_SCORE} THEN 'price'
             WHEN size_score >= {REVIEW_SCORE} THEN 'size' END
    """
    return (
        lookup_join(features, model, _MODEL_KEY, "left")
        .withColumn("z", expr(size_z))
        .withColumns({"price_score": expr(price_score), "size_score": expr(size_score)})
        .selectExpr(
            *("symbol", "seq", "ts", "price", "size", "price_score", "size_score"),
            f"{score} AS score",
            f"{reason} AS review_reason",
        )
    )


def _neighbour_distances(order: WindowSpec) -> dict[str, Column]:
    """Build ``moves``, an ascending array of time-scaled log-price distances to the neighbours.

    A missing neighbour has an infinite distance.
    """

    def abs_diff(col_name: str, offset: int) -> Column:
        return F.abs(col(col_name) - lag(col_name, offset).over(order))

    infinity = lit(float("inf"))
    offsets = [offset for offset in range(-_NEIGHBOURS, _NEIGHBOURS + 1) if offset]
    scales = [
        coalesce(sqrt(1 + abs_diff("second", offset) / _NOISE_SECONDS), infinity)
        for offset in offsets
    ]
    max_scale = _MAX_LEEWAY * sort_array(array(*scales))[1]
    moves = (
        coalesce(abs_diff("log_price", offset) / least(scale, max_scale), infinity)
        for offset, scale in zip(offsets, scales, strict=True)
    )
    return {"moves": sort_array(array(*moves))}
