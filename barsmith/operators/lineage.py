"""Resolve instrument rename chains to the original symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from barsmith.plans.joins import lookup_join
from barsmith.sources.scratch import materialize


def symbol_lineage(instruments: DataFrame) -> DataFrame:
    """Return each instrument's ``origin`` and number of ``renames``, flagging cycles as ``looped``.

    Uses pointer jumping: each iteration extends every unresolved path with the path of its current
    origin, doubling its length, so a chain of n renames takes about log2(n) iterations. Every
    iteration resolves at least one acyclic path while any remain, so the paths still unresolved
    when progress stops must lead into a cycle.
    """
    paths = instruments.where("original_name <> symbol").selectExpr(
        "symbol", "original_name AS origin", "1L AS renames", "false AS finished"
    )
    prev_unresolved_count = None
    while True:
        observation = Observation()
        compressed = _compress_paths(paths).observe(
            observation, expr("count_if(NOT finished) AS unfinished")
        )
        paths = materialize(compressed, "walks")
        if observation.get["unfinished"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = observation.get["unfinished"]

    return (
        instruments.select("symbol")
        .join(paths, "symbol", "left")
        .withColumn("looped", expr("finished <=> false"))
        .selectExpr(
            "symbol",
            "if(looped, NULL, coalesce(origin, symbol)) AS origin",
            "if(looped, NULL, int(coalesce(renames, 0))) AS renames",
            "looped",
        )
    )


def _compress_paths(paths: DataFrame) -> DataFrame:
    origin_paths = paths.selectExpr(
        "symbol AS origin", "struct(origin, renames, finished) AS onward"
    )
    compressed = lookup_join(
        paths.where("NOT finished"), origin_paths, ["origin"], "left"
    ).selectExpr(
        "symbol",
        "coalesce(onward.origin, origin) AS origin",
        "renames + coalesce(onward.renames, 0) AS renames",
        "coalesce(onward.finished, true) AS finished",
    )
    return paths.where("finished").unionByName(compressed)
