"""Streaming upsert of downloaded bars into the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.jobs.bar_store import open_bar_store, upsert_downloads
from barsmith.sources.market import Market
from barsmith.streaming.runner import Pace, run_stream


def stream_bar_upsert(market: Market, out: str, pace: Pace = Pace()) -> DataFrame:
    """Upsert incoming bars into ``<out>/bars``. An older download never overwrites a newer one."""
    store = open_bar_store(market.spark, out)
    downloads = market.stream("bars", pace.max_files_per_batch)
    run_stream(downloads, lambda batch, _: upsert_downloads(store, batch), out, pace)
    return store.read()
