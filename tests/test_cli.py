from __future__ import annotations

import csv
import datetime as dt

import pytest

from barsmith import Table, cli
from tests.support import parse_ts, settings


@pytest.fixture
def run(spark, awkward, capsys):
    def run_command(*args):
        with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            exit_code = cli.main([*args, "--data", awkward.folder])
        return exit_code, list(csv.DictReader(capsys.readouterr().out.splitlines()))

    return run_command


def test_history_prints_bars_oldest_first(run):
    options = (
        "--exchange XCM --interval 1H --n-bars 3 --fut-contract 1 --extended-session"
    )
    exit_code, bars = run("history", "OIL", *options.split())
    assert exit_code == 0 and [bar["symbol"] for bar in bars] == ["XCM:OIL1!"] * 3
    assert bars == sorted(bars, key=lambda bar: bar["datetime"])


def test_history_in_exchange_time(run):
    _, (bar,) = run("history", "XIN:TALUMO", "--n-bars", "1", "--exchange-time")
    assert parse_ts(bar["local_datetime"]) - parse_ts(bar["datetime"]) == dt.timedelta(
        minutes=330
    )


def test_quote_includes_all_fields(run):
    _, (quote,) = run("quote", "--symbols", "XIN:TALUMO", "--as-of", "2024-12-18 21:30")
    assert len(quote) == 24 and quote["symbol"] == "XIN:TALUMO"
    assert parse_ts(quote["lp_time"]) <= parse_ts("2024-12-18 21:30")


def test_unknown_symbol_returns_no_data_exit_code(run):
    assert run("history", "NOPE") == (cli.EXIT_NO_DATA, [])


@pytest.mark.parametrize(
    "option", ["--interval=2", "--fut-contract=front", "--n-bars=0"]
)
def test_rejects_invalid_options(run, option):
    with pytest.raises(SystemExit, match="2"):
        run("history", "TALUMO", option)


def test_search_covers_all_exchanges_by_default(run):
    _, hits = run("search", "metal")
    assert [hit["symbol"] for hit in hits[:2]] == ["XCM:METAL", "XUS:METAL"]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load-daily-history --n-bars 3", "/bars"),
        ("refresh-daily-bars --until 2024-12-01", "/bars"),
        ("stream-bar-upsert --max-files-per-batch 1", "/bars"),
        ("query top_movers", ""),
    ],
)
def test_commands_write_tables(spark, run, out, command, table):
    assert run(*command.split(), "--out", out) == (0, [])
    assert Table(spark, out + table).read().count() > 0
