"""Jobs that maintain, validate and export saved bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from barsmith.functions.times import epoch_day
from barsmith.intervals import Interval
from barsmith.operators.bars import OHLCV
from barsmith.operators.quality import faulty_bars
from barsmith.operators.saved import (
    BAR_KEY,
    VERSION_ORDER,
    filter_by_interval,
    latest_versions,
)
from barsmith.sources.market import Market
from barsmith.sources.tables import Table, overwrite_table

# RFC 4180 CSV that round-trips whitespace, line breaks, microseconds, null and NaN.
CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable across read tasks, so cap their size.
    "maxRecordsPerFile": 2_000_000,
}


def open_bar_store(spark: SparkSession, out: str) -> Table:
    """Open the table ``<out>/bars``, which holds the latest version of every bar."""
    return Table(spark, f"{out}/bars", BAR_KEY, zone=epoch_day("datetime"))


def upsert_downloads(store: Table, downloads: DataFrame) -> None:
    """Upsert downloaded rows into the store, writing only new or changed bars.

    The higher version wins and ties go to the incoming row, so merges are order-independent and
    idempotent. ``first_downloaded_at`` is the download time of the first stored version.
    """

    def stored_struct(*names: str) -> Column:
        return struct(*(f"stored.{name}" for name in names))

    first_seen_col = "first_downloaded_at"
    latest = latest_versions(downloads).selectExpr(
        *BAR_KEY,
        "exchange",
        *OHLCV,
        *VERSION_ORDER,
        f"downloaded_at AS {first_seen_col}",
    )
    is_same_or_newer = struct(*VERSION_ORDER) >= stored_struct(*VERSION_ORDER)
    has_changed = struct(*VERSION_ORDER, *OHLCV) != stored_struct(
        *VERSION_ORDER, *OHLCV
    )
    store.upsert(
        store.match(latest, zones_from=downloads)
        .where(col("stored").isNull() | (is_same_or_newer & has_changed))
        .withColumn(
            first_seen_col, coalesce(f"stored.{first_seen_col}", first_seen_col)
        )
        .drop("stored")
    )


def merge_downloads(market: Market, out: str) -> DataFrame:
    """Upsert the market's saved bars into the store ``<out>/bars``."""
    store = open_bar_store(market.spark, out)
    upsert_downloads(store, market.bars)
    return store.read()


def quarantine_bars(market: Market, out: str) -> DataFrame:
    """Write saved bars that fail validation, with the reasons, to ``<out>/quarantine``."""
    return overwrite_table(
        faulty_bars(market.bars, market.sessions), f"{out}/quarantine"
    )


def export_daily_files(market: Market, out: str) -> DataFrame:
    """Export the saved daily bars as CSV to ``<out>/daily_csv``, partitioned by exchange.

    A rerun replaces the export and moves the previous one to ``<out>/daily_csv.superseded``.
    """
    columns = ("symbol", "exchange", "datetime", *OHLCV)
    daily_bars = latest_versions(
        filter_by_interval(market.bars, Interval.daily)
    ).select(*columns)
    # Every task writes to each exchange partition, so a large exchange does not cause task skew.
    sorted_df = daily_bars.sortWithinPartitions("exchange", "symbol", "datetime")
    exported = overwrite_table(
        sorted_df, f"{out}/daily_csv", partitionBy="exchange", **CSV_OPTIONS
    )
    Table(market.spark, f"{out}/daily_csv").set_aside_superseded()
    # Spark reads an empty-string partition value back as null.
    return exported.fillna("", "exchange").select(*columns)
