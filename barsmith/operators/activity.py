"""Daily trading activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, struct, when

from barsmith.functions.numbers import is_finite, percent_change
from barsmith.operators.sessions import session_phase, with_session
from barsmith.operators.splits import split_factor, with_split_history
from barsmith.operators.ticks import aggregate_trades, daily_closes, is_valid_tick
from barsmith.plans.ranking import top_n_per_group


def session_phase_summary(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute trade count, volume and VWAP before, during and after each day's regular hours."""
    weight = when(is_finite("size") & (col("size") > 0), col("size"))
    session_ticks = with_session(ticks.where(is_valid_tick()), sessions, extended=True)
    return aggregate_trades(
        session_ticks.withColumn("phase", session_phase(col("ts"))).drop("exchange"),
        ["symbol", "trade_date", "phase"],
        [
            count("*").alias("tick_count"),
            expr("sum(coalesce(size, 0)) AS volume"),
            (F.sum(col("price") * weight) / F.sum(weight)).alias("vwap"),
        ],
    )


def top_movers(
    ticks: DataFrame, sessions: DataFrame, splits: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` symbols by absolute close-to-close return per exchange and day."""
    # A symbol has at most one close per trading day.
    window = Window.partitionBy("symbol").orderBy("trade_date")
    factor = split_factor(col("previous.trade_date"), col("trade_date"))
    closes = daily_closes(ticks, sessions).withColumn(
        "previous", lag(struct("trade_date", "close")).over(window)
    )
    changes = (
        with_split_history(closes, splits)
        .withColumn("previous_close", col("previous.close") / factor)
        .where("previous_close > 0")
        .withColumn("chp", percent_change(col("close"), col("previous_close")))
    )
    # Round so that floating-point error does not break ties between equal changes.
    sort_order = [F.round(F.abs("chp"), 6).desc(), "symbol"]
    group_keys = ["exchange", "trade_date"]
    return top_n_per_group(changes, group_keys, sort_order, n, "position").select(
        *group_keys, "position", "symbol", "close", "previous_close", "chp"
    )
