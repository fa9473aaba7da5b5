"""History requests: defaults, validation, symbol resolution and serving bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
    when,
)

from barsmith.functions.symbols import continuous_symbol, qualify_symbol
from barsmith.intervals import CODES, Interval
from barsmith.operators.bars import BAR_COLUMNS, last_n_bars
from barsmith.operators.futures import ALL_RANKS
from barsmith.plans.joins import broadcast_if_small, lookup_join

# Defaults for omitted request arguments, and the maximum number of bars per request.
DEFAULT_EXCHANGE = "NSE"
DEFAULT_INTERVAL = Interval.daily
DEFAULT_BARS = 10
MAX_BARS = 5000
# Estimated average number of bars per request; only used to size tasks.
TYPICAL_BARS = 100

SERIES_KEY = ("symbol", "interval_code", "extended_session")
RESULT_COLUMNS = ("request_id", *BAR_COLUMNS)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, qualify ``symbol`` and record the first validation error in ``problem``."""
    exchange = coalesce("exchange", lit(DEFAULT_EXCHANGE))
    interval_code = coalesce("interval_code", lit(DEFAULT_INTERVAL.value))
    n_bars = expr(f"least(coalesce(n_bars, {DEFAULT_BARS}), {MAX_BARS})")
    validation_error = (
        when(expr("symbol IS NULL OR symbol = ''"), "no_symbol")
        .when(~interval_code.isin(*CODES), "bad_interval")
        .when(n_bars < 1, "bad_count")
    )
    return requests.select(
        "request_id",
        qualify_symbol(col("symbol"), exchange, col("fut_contract")).alias("symbol"),
        interval_code.alias("interval_code"),
        n_bars.alias("n_bars"),
        expr("coalesce(extended_session, false) AS extended_session"),
        validation_error.alias("problem"),
        "requested_at",
    )


def get_well_formed_requests(requests: DataFrame) -> DataFrame:
    """Return validated requests that have a symbol and ask for at least one bar."""
    return (
        validate_requests(requests)
        .where("symbol IS NOT NULL AND n_bars >= 1")
        .drop("problem")
    )


def get_servable_requests(requests: DataFrame) -> DataFrame:
    """Return well-formed requests with a supported interval."""
    return get_well_formed_requests(requests).where(col("interval_code").isin(*CODES))


def get_requested_series(
    requests: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return each distinct series in validated requests with its max ``n_bars`` as ``depth``."""
    return requests.groupBy(*series_key).agg(F.max("n_bars").alias("depth"))


def resolve_symbols(
    requests: DataFrame, instruments: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Resolve each request's symbol as an ``instrument``, ``continuous`` series or ``unknown``."""
    listed_symbols = instruments.select(
        "symbol", col("exchange").alias("listed_on"), "description"
    )
    series_symbol = continuous_symbol(
        col("exchange"), col("root"), col("contract_rank")
    )
    continuous_series = (
        contracts.select("exchange", "root")
        .distinct()
        .withColumn("contract_rank", explode(lit(list(ALL_RANKS))))
        .withColumn("symbol", series_symbol)
    )
    request_symbols = validate_requests(requests).select("request_id", "symbol")
    joined = lookup_join(request_symbols, listed_symbols, ["symbol"], "left")
    return lookup_join(
        joined, continuous_series, ["symbol"], "left", sized_by=request_symbols
    ).selectExpr(
        "request_id",
        "symbol",
        "CASE WHEN listed_on IS NOT NULL THEN 'instrument' WHEN root IS NOT NULL THEN 'continuous'"
        " ELSE 'unknown' END AS kind",
        "coalesce(listed_on, exchange) AS exchange",
        "if(listed_on IS NULL, root, NULL) AS root",
        "if(listed_on IS NULL, contract_rank, NULL) AS contract_rank",
        "description",
    )


def join_requests_to_bars(
    requests: DataFrame,
    bars: DataFrame,
    series_key: Sequence[str],
    place: str = "recency",
) -> DataFrame:
    """Join each request to its series' bars whose rank column, ``place``, is at most ``n_bars``.

    Ranks are bucketed into pages that double in size, and the page is part of the join key. A
    request therefore matches fewer than twice the bars it asked for, regardless of series length.
    """

    def get_page_index(col_name: str) -> Column:
        return floor(log2(col_name))

    request_pages = requests.select("request_id", "n_bars", *series_key).withColumn(
        "page", explode(sequence(lit(0), get_page_index("n_bars")))
    )
    paged_bars = bars.withColumn("page", get_page_index(place))
    joined = lookup_join(
        request_pages, paged_bars, [*series_key, "page"], fan_out=TYPICAL_BARS
    )
    return joined.where(f"{place} <= n_bars").drop("page")


def serve_latest_bars(
    requests: DataFrame,
    bars: DataFrame,
    series_key: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``n_bars`` of each validated request's series."""
    required_columns = dict.fromkeys([*series_key, *BAR_COLUMNS, *also])
    latest_bars = last_n_bars(bars.select(*required_columns), MAX_BARS, series_key)
    depths = broadcast_if_small(get_requested_series(requests, series_key))
    requested_bars = (
        latest_bars.join(depths, list(series_key))
        .where("recency <= depth")
        .drop("depth")
    )
    return join_requests_to_bars(requests, requested_bars, series_key).select(
        *RESULT_COLUMNS, *also
    )


def find_unserved_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the requests whose ID is missing from ``results``, each with a ``reason``."""
    return (
        validate_requests(requests)
        .join(results.select("request_id").distinct(), "request_id", "left_anti")
        .withColumn("reason", expr("coalesce(problem, 'no_data')"))
        .drop("problem")
    )
