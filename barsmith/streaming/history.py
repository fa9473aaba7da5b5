"""Incremental updates of history request results from the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64

from barsmith.operators.bars import last_n_bars, resample_bars
from barsmith.operators.requested_series import series_bars, resolve_series_feeds
from barsmith.operators.requests import (
    RESULT_COLUMNS,
    MAX_BARS,
    SERIES_KEY,
    join_requests_to_bars,
    get_servable_requests,
    get_requested_series,
)
from barsmith.plans.joins import broadcast_if_small
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import Table
from barsmith.streaming.runner import Pace, validate_static_inputs
from barsmith.streaming.ticks import stream_new_trades

# Number of symbol hash buckets. A batch reads only the stored series in its symbols' buckets.
_SERIES_ZONES = 1024


def stream_history(market: Market, out: str, pace: Pace = Pace()) -> DataFrame:
    """Maintain each request's latest bars in ``<out>/bars`` as trades arrive.

    Requests for the same series share its bars, retained in ``<out>/series`` up to their longest
    lookback. A batch upserts only the changed bars and deletes those that fall outside the
    lookback. The other inputs must be static: resuming with different requests, splits or
    contracts raises ValueError.
    """
    requests = get_servable_requests(market.requests)
    static_inputs = {
        "requests": requests,
        "splits": market.splits,
        "contracts": market.contracts,
    }
    validate_static_inputs(market.spark, out, **static_inputs)
    depths = get_requested_series(requests)
    feeds = materialize(resolve_series_feeds(depths, market.contracts), "feeds")
    zone = pmod(xxhash64("symbol"), _SERIES_ZONES)
    series = Table(market.spark, f"{out}/series", [*SERIES_KEY, "period"], zone)
    results = Table(market.spark, f"{out}/bars", ["request_id", "period"])

    def upsert_bars(ticks: DataFrame, progress: dict) -> None:
        parts = series_bars(market, ticks, feeds, has_copies=False)
        ranked = _merge_and_rank_bars(parts, series).join(
            broadcast_if_small(depths), list(SERIES_KEY)
        )
        bars = materialize(
            ranked.where("recency <= depth OR former_recency IS NOT NULL"), "bars"
        )
        changed = join_requests_to_bars(requests, bars.where("changed"), SERIES_KEY)
        shifted_bars = bars.where("recency > former_recency")
        shifted_results = join_requests_to_bars(
            requests, shifted_bars, SERIES_KEY, place="former_recency"
        )
        # Write the results first, because this upsert is safe to replay after a failure.
        results.upsert(
            changed.select(*RESULT_COLUMNS, "period"),
            shifted_results.where("recency > n_bars"),
        )
        series_updates = bars.where("changed AND recency <= depth").select(
            *parts.columns
        )
        series.upsert(series_updates, bars.where("recency > depth"), progress)

    stream_new_trades(market, out, pace, series, upsert_bars, feeds)
    return results.read().drop("period")


def _merge_and_rank_bars(parts: DataFrame, series: Table) -> DataFrame:
    """Return all bars of the series in ``parts``, ranked by recency before and after the merge.

    Bars are only ever added, so a bar outside every request's lookback is never needed again and
    can be dropped. This bounds each window partition at twice the maximum bars per request.
    """
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("datetime"))
    new_bars = last_n_bars(parts, MAX_BARS, SERIES_KEY).withColumns(
        {"changed": lit(True), "former_recency": lit(None).cast("int")}
    )
    if not series.version:
        return new_bars
    new_bars = materialize(new_bars, "fresh")
    stored_bars = (
        series.near(new_bars)
        .join(new_bars.where("recency = 1"), list(SERIES_KEY), "left_semi")
        .withColumns(
            {"changed": lit(False), "former_recency": row_number().over(newest_first)}
        )
    )
    merged = resample_bars(
        new_bars.drop("recency").unionByName(stored_bars),
        ["symbol", "extended_session"],
        overlapping=True,
        also=[
            F.max("changed").alias("changed"),
            F.max("former_recency").alias("former_recency"),
        ],
    )
    return merged.withColumn("recency", row_number().over(newest_first))
