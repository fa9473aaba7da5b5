"""The command line: ``python -m barsmith COMMAND --data FOLDER ...``."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barsmith.functions.times import as_utc
from barsmith.intervals import CODES
from barsmith.jobs import bar_store, downloads, models, searches, ticks
from barsmith.jobs import history as history_jobs
from barsmith.operators.history import history
from barsmith.operators.quotes import full_quote
from barsmith.operators.search import search_symbols
from barsmith.queries import all_queries
from barsmith.settings import session_builder
from barsmith.sources.market import Market
from barsmith.sources.tables import overwrite_table
from barsmith.streaming.downloads import stream_bar_upsert
from barsmith.streaming.history import stream_history
from barsmith.streaming.responses import stream_response_status, stream_responses
from barsmith.streaming.runner import Pace
from barsmith.streaming.ticks import (
    stream_feed_health,
    stream_minute_bars,
    stream_quotes,
)

# The exit status for an empty answer; 1 is a failure and 2 a bad argument.
EXIT_NO_DATA = 3

JOBS = (
    downloads.download_history,
    downloads.download_into_store,
    downloads.resume_downloads,
    history_jobs.load_daily_history,
    history_jobs.answer_from_trades,
    history_jobs.answer_from_store,
    history_jobs.answer_from_best_source,
    ticks.load_ticks,
    ticks.refresh_daily_bars,
    ticks.store_symbol_sketches,
    bar_store.merge_downloads,
    bar_store.quarantine_bars,
    bar_store.export_daily_files,
    searches.decode_searches,
    searches.update_symbol_catalog,
    models.forecast_ranges,
    models.score_trades,
)
STREAMS = (
    stream_responses,
    stream_response_status,
    stream_quotes,
    stream_minute_bars,
    stream_history,
    stream_bar_upsert,
    stream_feed_health,
)


def bar_count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


# A command offers the options that its function has parameters for, with the function's defaults.
_OPTIONS = {
    "exchange": {"help": "the exchange's code"},
    "interval": {"choices": CODES, "help": "minutes, hours, day, week or month"},
    "n_bars": {"type": bar_count, "help": "how many of the latest bars"},
    "fut_contract": {"type": int, "help": "1 for the front contract, 2 for the next"},
    "extended_session": {"action": "store_true", "help": "include extended hours"},
    "exchange_time": {
        "action": "store_true",
        "help": "add the time on the exchange's clock",
    },
    "as_of": {"type": as_utc, "help": "the UTC time of the quote, by default now"},
    "symbols": {
        "nargs": "+",
        "metavar": "SYMBOL",
        "help": "by default all instruments",
    },
    "missing": {
        "choices": ("compat", "null"),
        "help": "make unreadable values zero or null",
    },
    "until": {
        "type": as_utc,
        "help": "read the trades that arrived before this UTC time",
    },
    "cutoff": {"type": as_utc, "help": "fit on the bars before this UTC time"},
    "idle_seconds": {"type": float, "help": "the silence that ends a response"},
    "deadline_seconds": {"type": float, "help": "how long a call may take"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barsmith").setLevel(logging.INFO)
    run = options.pop("run")
    folder = options.pop("data")
    return run(Market(session_builder().getOrCreate(), folder), **options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsmith", description="Market price history on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, function: Callable, run: Callable, prints: bool
    ) -> argparse.ArgumentParser:
        text = inspect.getdoc(function).replace("``", "")
        command = commands.add_parser(
            name.replace("_", "-"), help=text.splitlines()[0], description=text
        )
        command.set_defaults(run=run)
        command.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        out = (
            "write a table here instead of printing CSV"
            if prints
            else "the job's own folder"
        )
        command.add_argument("--out", required=not prints, help=out)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in _OPTIONS:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    required=parameter.default is parameter.empty,
                    **_OPTIONS[parameter.name],
                )
        return command

    add("history", history, _history, prints=True).add_argument("symbol")
    add("search", search_symbols, _search, prints=True).add_argument("text")
    add("quote", full_quote, _quote, prints=True)
    query = add("query", _query, _query, prints=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    for job in JOBS:
        add(job.__name__, job, _job, prints=False).set_defaults(job=job)
    for job in STREAMS:
        stream = add(job.__name__, job, _stream, prints=False)
        stream.set_defaults(job=job)
        stream.add_argument(
            "--every", help="keep running, and look for files this often"
        )
        stream.add_argument(
            "--max-files-per-batch", type=int, default=Pace.max_files_per_batch
        )
    return parser


def _history(market: Market, out: str | None, **request: object) -> int:
    return _output_results(history(market, **request), out)


def _quote(market: Market, out: str | None, **question: object) -> int:
    return _output_results(full_quote(market, **question), out)


def _search(market: Market, out: str | None, **question: str) -> int:
    return _output_results(search_symbols(market.instruments, **question), out)


def _query(market: Market, out: str, name: str) -> int:
    """Write the result of a ready-made query to the table at ``<out>``."""
    return _output_results(all_queries()[name](market.spark, market.folder), out)


def _job(market: Market, job: Callable, **options: object) -> int:
    job(market, **options)
    return 0


def _stream(
    market: Market, every: str | None, max_files_per_batch: int, **options: object
) -> int:
    return _job(market, pace=Pace(every, max_files_per_batch), **options)


def _output_results(rows: DataFrame, out: str | None) -> int:
    """Write ``rows`` to a table or print them; the exit status says whether there were any."""
    if out:
        found = not overwrite_table(rows, out).isEmpty()
    else:
        found = False
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(rows.columns)
        for row in rows.toLocalIterator():
            writer.writerow(row)
            found = True
    if not found:
        print("no data", file=sys.stderr)
    return 0 if found else EXIT_NO_DATA
