"""Parsing of stored symbol search replies, whose JSON has no fixed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from barsmith.functions.text import strip_highlight
from barsmith.functions.variants import (
    array_at,
    json_type,
    object_at,
    parse_strict,
    string_at,
)
from barsmith.intervals import Interval
from barsmith.operators.bars import BAR_COLUMNS, last_n_bars
from barsmith.operators.requests import DEFAULT_BARS
from barsmith.operators.saved import filter_by_interval, latest_versions
from barsmith.plans.joins import lookup_join

# The JSON fields of a hit that are extracted into columns.
HIT_FIELDS = ("symbol", "description", "type", "exchange", "currency_code")


def explode_search_hits(search_responses: DataFrame) -> DataFrame:
    """Explode JSON array replies into one row per element, with ``pos`` and the variant ``hit``."""
    hits = posexplode(array_at(_parse_reply())).alias("pos", "hit")
    return search_responses.select("search_id", "searched_at", hits)


def decode_search_results(search_responses: DataFrame) -> DataFrame:
    """Return one row per hit with its standard fields and full JSON, without highlight tags."""
    return explode_search_hits(search_responses).select(*_hit_columns())


def decode_replies(search_responses: DataFrame) -> DataFrame:
    """Return the ``decode_search_results`` rows plus one per unreadable reply, parsing only once.

    A reply is unreadable if it is not a JSON array. The ``unreadable`` struct is set only on those
    rows, and holds the original search record and the ``reason``.
    """
    reason = expr("""
        CASE WHEN coalesce(body, '') = '' THEN 'empty'
             WHEN reply IS NULL THEN 'invalid_json'
             ELSE 'not_an_array' END AS reason
    """)
    unreadable = when(isnull("hits"), struct(*search_responses.columns, reason))
    return (
        search_responses.withColumn("reply", _parse_reply())
        .withColumn("hits", array_at(col("reply")))
        .withColumn("unreadable", unreadable)
        .select("search_id", "unreadable", posexplode_outer("hits").alias("pos", "hit"))
        .where("pos IS NOT NULL OR unreadable IS NOT NULL")
        .select(*_hit_columns(), "unreadable")
    )


def get_instrument_hits(search_responses: DataFrame) -> DataFrame:
    """Return hits that identify an instrument, with qualified ``symbol``, description and type."""
    hit = col("hit")
    symbol = concat(string_at(hit, "$.exchange"), lit(":"), string_at(hit, "$.symbol"))
    detail_cols = {
        name: string_at(hit, f"$.{name}") for name in ("description", "type")
    }
    hits = explode_search_hits(search_responses).withColumns(
        {"symbol": symbol, **detail_cols}
    )
    return hits.where("symbol IS NOT NULL").drop("hit")


def field_profile(search_responses: DataFrame) -> DataFrame:
    """Profile hit fields by name and JSON type, with counts and first and last seen times."""
    fields = explode(object_at(col("hit"))).alias("field", "value")
    return (
        explode_search_hits(search_responses)
        .select("search_id", "searched_at", fields)
        .groupBy("field", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("hit_count"),
            count_distinct("search_id").alias("search_count"),
            F.min("searched_at").alias("first_seen"),
            F.max("searched_at").alias("last_seen"),
        )
    )


def first_hit_history(
    search_responses: DataFrame, bars: DataFrame, n_bars: int = DEFAULT_BARS
) -> DataFrame:
    """Return the latest saved daily bars for each search's first hit."""
    first_hits = (
        get_instrument_hits(search_responses)
        .where("pos = 0")
        .select("search_id", "symbol")
    )
    latest_bars = last_n_bars(
        latest_versions(filter_by_interval(bars, Interval.daily)), n_bars
    )
    joined = lookup_join(first_hits, latest_bars.select(*BAR_COLUMNS), ["symbol"])
    return joined.select("search_id", *BAR_COLUMNS)


def _hit_columns() -> list[Column | str]:
    fields = (string_at(col("hit"), f"$.{name}").alias(name) for name in HIT_FIELDS)
    return ["search_id", "pos", *fields, to_json("hit").alias("hit")]


def _parse_reply() -> Column:
    return parse_strict(strip_highlight(col("body")))
