"""Queries that qualify, resolve and search instrument symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.functions import text as text_functions
from barsmith.functions.times import moment
from barsmith.jobs.searches import decode_searches, update_symbol_catalog
from barsmith.operators import lineage, requests, search, search_replies
from barsmith.sources.market import Market
from barsmith.sources.scratch import new_scratch_path


def qualify_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fully qualified symbol for each request."""
    return validate_requests(spark, folder).select("request_id", "symbol")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request with defaults applied and any validation errors."""
    return requests.validate_requests(Market(spark, folder).requests).drop(
        "requested_at"
    )


def resolve_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each request to an instrument or continuous future, or flag it as unknown."""
    market = Market(spark, folder)
    return requests.resolve_symbols(
        market.requests, market.instruments, market.contracts
    )


def suggest_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three listed symbols for each mistyped request."""
    market = Market(spark, folder)
    return search.suggest_symbols(market.requests, market.instruments)


def symbol_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's original symbol."""
    return lineage.symbol_lineage(Market(spark, folder).instruments)


def search_symbols(
    spark: SparkSession, folder: str, text: str = "METAL", exchange: str = "XCM"
) -> DataFrame:
    """Return the instruments on ``exchange`` that match ``text``, ranked by relevance."""
    return search.search_symbols(Market(spark, folder).instruments, text, exchange)


def search_symbols_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matching instruments for each logged search."""
    market = Market(spark, folder)
    return search.search_symbols_batch(market.search_responses, market.instruments)


def strip_highlight(spark: SparkSession, folder: str) -> DataFrame:
    """Strip highlight tags from each stored search response."""
    body = text_functions.strip_highlight(col("body"))
    return Market(spark, folder).search_responses.select(
        "search_id", body.alias("body")
    )


def decode_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Decode stored search responses into one row per hit."""
    return decode_searches(Market(spark, folder), new_scratch_path(spark, "searches"))


def search_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields in search hits: their names, types and when they were first seen."""
    return search_replies.field_profile(Market(spark, folder).search_responses)


def search_then_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 10 saved daily bars for each search's first hit."""
    market = Market(spark, folder)
    return search_replies.first_hit_history(market.search_responses, market.bars)


def symbol_catalog_upsert(
    spark: SparkSession, folder: str, cutoff: str = "2024-12-01"
) -> DataFrame:
    """Build a symbol catalog from the searches before ``cutoff``, then upsert the later ones."""
    searches_df = Market(spark, folder).search_responses
    output_path = new_scratch_path(spark, "catalog")
    is_before_cutoff = col("searched_at") < moment(cutoff)
    update_symbol_catalog(
        Market(spark, search_responses=searches_df.where(is_before_cutoff)), output_path
    )
    return update_symbol_catalog(
        Market(spark, search_responses=searches_df.where(~is_before_cutoff)),
        output_path,
    )
