"""Jobs that process the socket log of history requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.functions.symbols import exchange_of
from barsmith.jobs.bar_store import open_bar_store, upsert_downloads
from barsmith.operators.requests import validate_requests
from barsmith.operators.responses import (
    MissingValueMode,
    decode_bars,
    read_responses,
    unfinished_calls,
)
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import overwrite_table, report_rejected_rows


def download_history(
    market: Market, out: str, missing: MissingValueMode = "compat"
) -> DataFrame:
    """Decode the message log into ``<out>/bars``, listing the rest in ``<out>/without_block``."""
    responses = materialize(read_responses(market.messages), "responses")
    bars = overwrite_table(decode_bars(responses, missing), f"{out}/bars")
    without_block = responses.where("block IS NULL").drop("block")
    report_rejected_rows(
        without_block, f"{out}/without_block", "responses had no block of bars"
    )
    return bars


def download_into_store(market: Market, out: str) -> DataFrame:
    """Decode the regular-hours responses and upsert them into the store ``<out>/bars``.

    If the store does not exist yet, it is first seeded with the market's saved bars.
    """
    store = open_bar_store(market.spark, out)
    if not store.version:
        upsert_downloads(store, market.bars)

    requests = validate_requests(market.requests).where("NOT extended_session")
    requests = requests.selectExpr(
        "request_id", "interval_code", "requested_at AS downloaded_at"
    )
    decoded = (
        decode_bars(read_responses(market.messages))
        .join(requests, "request_id")
        .withColumnRenamed("request_id", "download_id")
        .withColumn("exchange", exchange_of(col("symbol")))
    )
    upsert_downloads(store, materialize(decoded, "decoded"))
    return store.read()


def resume_downloads(market: Market, out: str) -> DataFrame:
    """Write the calls needed to retry all incomplete requests to ``<out>/work_list``."""
    return overwrite_table(
        unfinished_calls(market.requests, market.messages), f"{out}/work_list"
    )
