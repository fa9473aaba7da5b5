"""Queries over the socket log of history requests: responses, frames and decoded bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs import downloads
from barsmith.operators import estimates, responses
from barsmith.operators.bars import OHLCV
from barsmith.operators.responses import read_responses
from barsmith.operators.saved import BAR_KEY
from barsmith.sources.market import Market
from barsmith.sources.scratch import new_scratch_path


def download_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the download job and return the bars stored for each logged request."""
    return downloads.download_history(
        Market(spark, folder), new_scratch_path(spark, "downloads")
    )


def download_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all regular-hours responses into the saved bars and return the bar store."""
    store_df = downloads.download_into_store(
        Market(spark, folder), new_scratch_path(spark, "bar-store")
    )
    return store_df.select(*BAR_KEY, *OHLCV, "downloaded_at")


def resume_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimal set of calls needed to retry all requests with incomplete responses."""
    return downloads.resume_downloads(
        Market(spark, folder), new_scratch_path(spark, "resume")
    )


def assemble_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the raw response text for each request."""
    return responses.assemble_responses(Market(spark, folder).messages)


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each logged frame into its method and parameters."""
    return responses.parse_messages(Market(spark, folder).messages)


def decode_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the bars in each response, replacing unparseable values with zero."""
    return responses.decode_bars(read_responses(Market(spark, folder).messages))


def decode_bars_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the bars in each response, replacing unparseable values with null."""
    return responses.decode_bars(
        read_responses(Market(spark, folder).messages), missing="null"
    )


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return all entries after zero-filling, including those without a valid timestamp."""
    entries_df = responses.decode_entries(
        read_responses(Market(spark, folder).messages)
    )
    return responses.fill_missing_values(entries_df)


def discarded_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Find responses that lose valid volumes to zero-filling and are better decoded with nulls."""
    return responses.discarded_volumes(read_responses(Market(spark, folder).messages))


def lenient_double(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw price and volume with its parsed numeric value."""
    return responses.extract_raw_values(read_responses(Market(spark, folder).messages))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's epoch seconds with the parsed UTC timestamp."""
    return responses.extract_raw_times(read_responses(Market(spark, folder).messages))


def audit_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and bar count for each request."""
    market = Market(spark, folder)
    return responses.audit_responses(market.requests, read_responses(market.messages))


def apply_series_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's series with all subsequent blocks and live updates applied."""
    return responses.apply_series_updates(Market(spark, folder).messages)


def approx_response_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate response latency percentiles per interval."""
    market = Market(spark, folder)
    return estimates.response_latency(market.requests, market.messages)
