"""Bars saved from overlapping downloads, in which one bar may have many versions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, lit, struct, trunc, when

from barsmith.functions.numbers import all_finite, is_finite
from barsmith.intervals import Interval
from barsmith.operators.bars import OHLCV, Intervals, rollup_bars
from barsmith.operators.requests import get_well_formed_requests, serve_latest_bars
from barsmith.operators.sessions import filter_session
from barsmith.operators.splits import PRICES, split_factor, collect_split_history
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.plans.ranking import top_n_per_group
from barsmith.plans.sizing import repartition_if_large, find_skewed_groups
from barsmith.sources.scratch import materialize_with_source_stats

SAVED_SERIES_KEY = ("symbol", "interval_code")
BAR_KEY = (*SAVED_SERIES_KEY, "datetime")
VERSION_ORDER = ("downloaded_at", "download_id", "pos")
_DOWNLOAD_ORDER = VERSION_ORDER[:2]
_DOWNLOAD_KEY = (*SAVED_SERIES_KEY, *_DOWNLOAD_ORDER)
# BAR_KEY with the timestamp first, so most sort comparisons are decided by the first column.
_BAR_GROUP_KEY = ("datetime", *SAVED_SERIES_KEY)


def latest_versions(bars: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Return the latest version of each bar as stored, never mixing values across versions.

    ``by_symbol`` sorts by symbol and time, so that a later window in that order reuses the sort.
    """
    key = ("symbol", "datetime", "interval_code") if by_symbol else _BAR_GROUP_KEY
    newest_first = [desc(name) for name in VERSION_ORDER]
    return top_n_per_group(bars, key, newest_first, 1, "age").drop("age")


def filter_by_interval(bars: DataFrame, interval: Interval | str) -> DataFrame:
    """Filter saved bars to a single interval."""
    return bars.where(col("interval_code") == Interval(interval).value)


def to_partial_bars(saved_bars: DataFrame) -> DataFrame:
    """Convert saved bars with finite prices to partial bars. Non-finite volume becomes 0."""
    return saved_bars.where(all_finite(*PRICES)).withColumns(
        {
            "volume": when(is_finite("volume"), col("volume")).otherwise(0.0),
            "part_count": lit(1),
            **dict.fromkeys(("open_ts", "close_ts"), col("datetime")),
            **dict.fromkeys(("open_seq", "close_seq"), lit(0)),
        }
    )


def rollup_saved(
    bars: DataFrame, sessions: DataFrame, source: Interval | str, targets: Intervals
) -> DataFrame:
    """Roll up saved ``source`` bars to coarser intervals, using the values as stored.

    Intraday bars must fall in regular hours; longer ones must start at a regular session open.
    """
    partial_bars = to_partial_bars(latest_versions(filter_by_interval(bars, source)))
    session_bars = filter_session(partial_bars, sessions, time="datetime")
    if not Interval(source).minutes:
        session_bars = session_bars.where("datetime = anchor")
    return rollup_bars(session_bars, source, targets)


def history_from_store(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Serve regular-hours requests from saved bars with the exact symbol and interval."""
    valid_requests = get_well_formed_requests(requests).where("NOT extended_session")
    requested_bars = lookup_join(
        bars,
        valid_requests.select(*SAVED_SERIES_KEY).distinct(),
        SAVED_SERIES_KEY,
        "left_semi",
    )
    return serve_latest_bars(
        valid_requests, latest_versions(requested_bars), SAVED_SERIES_KEY
    )


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Return each version that changed a bar's values, with its number and validity period."""
    values = struct(*OHLCV)

    def flag_changes(window: WindowSpec) -> dict[str, Column]:
        return {"changed": ~values.eqNullSafe(lag(values).over(window))}

    def get_valid_to(window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": lead("downloaded_at").over(window)}

    return (
        OrderedGroups.of(
            bars.drop("exchange"), _BAR_GROUP_KEY, VERSION_ORDER, drop_copies=True
        )
        .with_nearby(flag_changes, before=1)
        .where("changed")
        .with_number("version")
        .with_nearby(get_valid_to, after=1)
        .rows()
        .selectExpr(
            *BAR_KEY,
            "int(version) AS version",
            *OHLCV,
            "downloaded_at AS valid_from",
            "valid_to",
        )
    )


def detect_restatements(
    bars: DataFrame, splits: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare the price scale of each download with the preceding one, if they share bars.

    ``observed_ratio`` is the exact median of the earlier close over the later one, where both are
    finite and positive, and ``restated`` is true if it differs from 1 by more than ``tolerance``.
    ``listed_ratio`` is the ratio expected from the splits between the two download dates.
    """
    downloads = OrderedGroups.of(
        bars.select(*_DOWNLOAD_KEY).distinct(),
        SAVED_SERIES_KEY,
        _DOWNLOAD_ORDER,
        sized_by=bars,
    )

    def get_previous_download(window: WindowSpec) -> dict[str, Column]:
        return {"just_before": lag(struct(*_DOWNLOAD_ORDER)).over(window)}

    def get_next_ratio(window: WindowSpec) -> dict[str, Column]:
        return {"next_ratio": lead("ratio").over(window)}

    # A bar's previous version may predate the immediately preceding download, so each download
    # gets a header row identifying its predecessor. The header's null ratio makes it sort first.
    headers = downloads.with_nearby(get_previous_download, before=1).rows().dropna()
    ratios = _compute_close_ratios(bars).unionByName(headers, allowMissingColumns=True)
    ratio_order = "ratio", "datetime"
    if find_skewed_groups(bars, _DOWNLOAD_KEY) is None:
        ordered = OrderedGroups(
            _DOWNLOAD_KEY, ratio_order, repartition_if_large(ratios, _DOWNLOAD_KEY)
        )
    else:
        # Splitting a skewed download takes several passes; materialize to shuffle the bars once.
        materialized = materialize_with_source_stats(ratios, "ratios")
        ordered = OrderedGroups.of(materialized, _DOWNLOAD_KEY, ratio_order)
    median_expr = "if(shared_bars % 2 = 1, ratio, (ratio + next_ratio) / 2)"
    medians = (
        ordered.with_running(just_before=(F.max, col("just_before")))
        .where(
            "previous_at = just_before.downloaded_at AND previous_id = just_before.download_id"
        )
        .with_number("place")
        .with_nearby(get_next_ratio, after=1)
        .with_size("shared_bars")
        .rows()
        .where("place = (shared_bars + 1) DIV 2")
        .withColumn("observed_ratio", expr(median_expr))
    )
    listed_ratio = split_factor(
        col("previous_at").cast("date"), col("downloaded_at").cast("date")
    )
    return lookup_join(
        medians, collect_split_history(splits), ["symbol"], "left", sized_by=bars
    ).select(
        *_DOWNLOAD_KEY,
        "previous_at",
        "shared_bars",
        "observed_ratio",
        (~col("observed_ratio").between(1 - tolerance, 1 + tolerance)).alias(
            "restated"
        ),
        listed_ratio.alias("listed_ratio"),
    )


def _compute_close_ratios(bars: DataFrame) -> DataFrame:
    """Compute the ``ratio`` of the previous valid close to the current one, per bar and download.

    ``previous_at`` and ``previous_id`` identify the download that the previous close came from.
    """
    download = struct(*_DOWNLOAD_ORDER)

    def flag_replaced(window: WindowSpec) -> dict[str, Column]:
        return {"replaced": download.eqNullSafe(lead(download).over(window))}

    def compare_with_previous(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_at": lag("downloaded_at").over(window),
            "previous_id": lag("download_id").over(window),
            "ratio": lag("close").over(window) / col("close"),
        }

    # Shuffle by series and month, since adjacent bars compress far better together.
    month = trunc(col("datetime").cast("date"), "month").alias("month")
    closes = bars.where("pos IS NOT NULL").select(
        *_DOWNLOAD_KEY, month, "datetime", "close", "pos"
    )
    keys = ["month", *SAVED_SERIES_KEY]
    order_cols = ["datetime", *VERSION_ORDER]
    monthly_groups = OrderedGroups.of(closes, keys, order_cols, drop_copies=True)
    # The windows are partitioned by bar and reuse the shuffle and sort of the monthly groups.
    return (
        replace(monthly_groups, keys=(*keys, "datetime"), order=VERSION_ORDER)
        .with_nearby(flag_replaced, after=1)
        .where(~col("replaced") & is_finite("close") & (col("close") > 0))
        .with_nearby(compare_with_previous, before=1)
        .rows()
        .where("ratio IS NOT NULL")
        .select(*_DOWNLOAD_KEY, "previous_at", "previous_id", "ratio", "datetime")
    )
