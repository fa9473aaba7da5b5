"""Tests for symbol search. All instruments and responses, even malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from barsmith import search_symbols
from barsmith.operators.lineage import symbol_lineage
from barsmith.operators.search_replies import decode_search_results
from tests.support import make_df, collect_tuples

INSTRUMENTS = [
    ("X:ZGOLD", "ZGOLD", "X", None),
    ("X:GOLDEN", "GOLDEN", "X", "100% pure"),
    ("Y:GOLD", "GOLD", "Y", ""),
    ("X:A", "A", "X", "Fool's Gold"),
    ("X:gold", "gold", "X", "ÉCU"),
]


@pytest.mark.parametrize(
    ("text", "exchange", "expected"),
    [
        ("Gold", "X", ["X:gold", "X:GOLDEN", "X:ZGOLD", "X:A"]),
        ("GOLD", "", ["X:gold", "Y:GOLD", "X:GOLDEN", "X:ZGOLD", "X:A"]),
        ("gold", "x", []),
        ("%", None, ["X:GOLDEN"]),
        ("écu", "", ["X:gold"]),
        ("ecu", "", []),
        ("", "Y", ["Y:GOLD"]),
    ],
)
def test_search_matches_literally_and_ranks_by_relevance(
    spark, text, exchange, expected
):
    results = search_symbols(
        make_df(spark, "instruments", INSTRUMENTS), text, exchange
    ).collect()
    assert [(row.position, row.symbol) for row in results] == list(
        enumerate(expected, 1)
    )


def test_hits_round_trip_through_json(spark):
    hits = [
        {"symbol": "A", "lot": 0.01, "feed": {"ids": [1, None]}, "é": '"😀"\n'},
        None,
        "more",
        3,
    ]
    body = json.dumps(hits, indent=1).replace('"A"', '"<em>A</em>"')
    decoded = decode_search_results(
        make_df(spark, "search_responses", [(1, "a", "", body)])
    )
    assert [json.loads(hit) for _, hit in collect_tuples(decoded, "pos", "hit")] == hits


def test_very_long_string_is_decoded(spark):
    body = json.dumps([{"description": "x" * 21_000_000}])
    decoded = decode_search_results(
        make_df(spark, "search_responses", [(1, "a", "", body)])
    )
    assert collect_tuples(decoded, "length(description)") == [(21_000_000,)]


@pytest.mark.parametrize("length", [1, 2, 4, 63, 64, 65])
def test_lineage_resolves_rename_chains_and_detects_cycles(spark, length):
    edges = [(f"N{i + 1}", f"N{i}") for i in range(length)] + [
        ("A", "B"),
        ("B", "C"),
        ("C", "B"),
    ]
    lineage = symbol_lineage(
        spark.createDataFrame(edges, "symbol string, original_name string")
    )
    expected = [(f"N{i}", "N0", i, False) for i in range(1, length + 1)]
    assert collect_tuples(lineage) == [
        (name, None, None, True) for name in "ABC"
    ] + sorted(expected)
