"""Beta against an index and pairwise correlations of daily returns."""

from __future__ import annotations

from dataclasses import replace

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    ln,
    struct,
    year,
)

from barsmith.functions.times import epoch_micros
from barsmith.intervals import Interval
from barsmith.operators import correlation_tiles
from barsmith.operators.saved import filter_by_interval
from barsmith.operators.series import adjusted_closes, build_adjusted_series, growth
from barsmith.operators.sessions import join_on_session_open
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.sources.scratch import materialize

# Pickle the tile module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(correlation_tiles)

# Approximate limits per tile. A tile has fewer symbols if their returns exceed TILE_RETURNS.
TILE_SYMBOLS = 1024
TILE_RETURNS = 2_000_000


def index_beta(
    bars: DataFrame,
    sessions: DataFrame,
    splits: DataFrame,
    index: str,
    min_pairs: int = 20,
) -> DataFrame:
    """Compute the beta and correlation of each symbol's daily log returns against ``index``."""

    def compute_log_returns(symbol_bars: DataFrame, output_col: str) -> DataFrame:
        # The calendar join leaves at most one bar per symbol and trading day.
        window = Window.partitionBy("symbol").orderBy("trade_date")
        return (
            join_on_session_open(adjusted_closes(symbol_bars, splits), sessions)
            .withColumns(growth(window))
            .where("growth IS NOT NULL")
            .selectExpr("symbol", "trade_date", f"ln(growth) AS {output_col}")
        )

    is_index = col("symbol") == index
    index_returns = compute_log_returns(bars.where(is_index), "x").drop("symbol")
    return (
        lookup_join(
            compute_log_returns(bars.where(~is_index), "y"),
            index_returns,
            ["trade_date"],
        )
        .groupBy("symbol")
        .agg(
            expr("count(*) AS pair_count"),
            expr("covar_pop(x, y) AS covariance"),
            expr("if(min(x) < max(x), var_pop(x), NULL) AS x_variance"),
            expr("if(min(y) < max(y), var_pop(y), NULL) AS y_variance"),
        )
        .where(col("pair_count") >= min_pairs)
        .selectExpr(
            "symbol",
            "pair_count",
            "try_divide(covariance, x_variance) AS beta",
            "try_divide(covariance, sqrt(x_variance * y_variance)) AS correlation",
        )
    )


def correlated_pairs(
    bars: DataFrame,
    splits: DataFrame,
    min_correlation: float = 0.8,
    min_pairs: int = 20,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Find symbol pairs on the same exchange whose daily log returns are highly correlated.

    Each correlation uses only the timestamps that the pair shares, so pairs cannot be pruned with
    a per-symbol signature. Instead, each exchange's series with enough returns are sorted by time
    range and split into bounded tiles, and each task compares two tiles by matrix multiplication.
    Each yearly chunk of returns is sent only to overlapping tiles, and only qualifying pairs are
    emitted as rows.
    """
    return_chunks = materialize(
        _get_pairable_returns(bars, splits).aggregated(_chunk_returns_by_year),
        "returns",
    )
    tiles = materialize(_assign_tiles(return_chunks, min_pairs, tile_symbols), "tiles")
    tile_ranges = (
        tiles.groupBy("exchange", "tile")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("exchange")
        .agg(expr("collect_list(struct(tile, first, last)) AS spans"))
    )
    overlapping_ranges_sql = (
        "filter(spans, span -> span.first <= last AND first <= span.last)"
    )
    tiled_chunks = return_chunks.join(tiles.select("symbol", "tile"), "symbol")
    compare_tiles = correlation_tiles.close_pairs
    return (
        lookup_join(tiled_chunks, tile_ranges, ["exchange"])
        .withColumn("partner", expr(f"explode({overlapping_ranges_sql}.tile)"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("spans", "first", "last", "partner")
        .groupBy("exchange", "low", "high")
        .applyInArrow(
            lambda tile_pair: compare_tiles(tile_pair, min_correlation, min_pairs),
            "symbol_a string, symbol_b string, pair_count bigint, correlation double",
        )
    )


def _chunk_returns_by_year(series: DataFrame) -> DataFrame:
    """Collect log returns into arrays per symbol and year, to shuffle few rows of bounded size."""
    point = struct(
        epoch_micros(col("datetime")).alias("time"), ln("growth").alias("value")
    )
    return (
        series.groupBy("symbol", "exchange", year("datetime"))
        .agg(collect_list(point).alias("points"))
        .selectExpr(
            "exchange", "symbol", "points.time AS times", "points.value AS values"
        )
        .withColumns({"first": array_min("times"), "last": array_max("times")})
    )


def _assign_tiles(
    return_chunks: DataFrame, min_pairs: int, tile_symbols: int
) -> DataFrame:
    """Return the ``tile`` and time range of each series with at least ``min_pairs`` returns."""
    min_symbol_weight = max(TILE_RETURNS // tile_symbols, 1)
    series = (
        return_chunks.groupBy("exchange", "symbol")
        .agg(
            *map(
                expr, ("min(first) first", "max(last) last", "sum(size(times)) returns")
            )
        )
        .where(col("returns") >= min_pairs)
    )
    return (
        OrderedGroups.of(series, ["exchange"], ["first", "last", "symbol"])
        .with_running(filled=(F.sum, greatest("returns", lit(min_symbol_weight))))
        .rows()
        .withColumn(
            "tile", expr(f"(filled - 1) DIV {min_symbol_weight * tile_symbols}")
        )
    )


def _get_pairable_returns(bars: DataFrame, splits: DataFrame) -> OrderedGroups:
    """Compute daily ``growth``; for skewed symbols, drop timestamps that no other symbol shares."""
    series = build_adjusted_series(bars, splits, by_symbol=True).with_nearby(
        growth, before=1
    )
    if series.pieces is not None:
        shared_times = (
            filter_by_interval(bars, Interval.daily)
            .groupBy("datetime", "exchange")
            .agg(expr("min(symbol) < max(symbol) AS shared"))
            .where("shared")
        )
        pairable_returns = lookup_join(
            series.pieces, shared_times, ["datetime", "exchange"], "left_semi"
        )
        series = replace(series, pieces=pairable_returns)
    return series.where("growth IS NOT NULL")
