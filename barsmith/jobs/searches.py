"""Jobs that process stored symbol searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barsmith.functions.times import epoch_day
from barsmith.operators.search_replies import decode_replies, get_instrument_hits
from barsmith.sources.ledgers import Ledger
from barsmith.sources.market import Market
from barsmith.sources.tables import Table, overwrite_table, report_rejected_rows


def decode_searches(market: Market, out: str) -> DataFrame:
    """Decode search responses into ``<out>/replies``, reporting failures in ``<out>/unreadable``.

    Each response is parsed once. The table is partitioned into ``area=hits``, which is returned,
    and ``area=unreadable``, which is the source of the failure report.
    """
    area = expr("if(unreadable IS NULL, 'hits', 'unreadable')")
    decoded = decode_replies(market.search_responses).withColumn("area", area)
    stored = overwrite_table(decoded, f"{out}/replies", partitionBy="area")
    malformed = stored.where("area = 'unreadable'").select("unreadable.*")
    report_rejected_rows(
        malformed, f"{out}/unreadable", "search replies were no JSON array"
    )
    return stored.where("area = 'hits'").drop("area", "unreadable")


def update_symbol_catalog(market: Market, out: str) -> DataFrame:
    """Upsert the symbols returned by searches into ``<out>/catalog``.

    Hits are deduplicated through a ledger, so updates are idempotent and order-independent.
    """
    hits = Ledger(
        market.spark, f"{out}/seen_hits", ["search_id", "pos"], epoch_day("searched_at")
    )
    catalog = Table(market.spark, f"{out}/catalog", ["symbol"])
    hits.admit(get_instrument_hits(market.search_responses))
    if hits.is_ahead_of(catalog):
        hit_stats = (
            hits.unread(catalog)
            .groupBy("symbol")
            .agg(
                expr(
                    "max(struct(searched_at, search_id, pos, description, type)) AS last_hit"
                ),
                expr("min(searched_at) AS first_seen"),
                expr("count(*) AS hit_count"),
            )
        )
        updates = catalog.match(hit_stats).selectExpr(
            "symbol",
            "greatest(last_hit, stored.last_hit) AS last_hit",
            "least(first_seen, stored.first_seen) AS first_seen",
            "hit_count + coalesce(stored.hit_count, 0) AS hit_count",
        )
        catalog.upsert(updates, progress=hits.mark)
    return catalog.read().selectExpr(
        "symbol",
        "last_hit.description",
        "last_hit.type",
        "first_seen",
        "last_hit.searched_at AS last_seen",
        "hit_count",
    )
