"""Parse the interleaved socket log into responses, frames and typed bars.

A response is a request's deduplicated messages ordered by ``msg_seq``, up to and including the
first with the completion marker. It ends early if the gap between messages exceeds the timeout.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    lag,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from barsmith.functions import payloads
from barsmith.functions.numbers import is_finite, lenient_double
from barsmith.functions.times import epoch_to_timestamp, seconds
from barsmith.functions.variants import array_at, parse_strict, string_at
from barsmith.operators.bars import BAR_COLUMNS, OHLCV
from barsmith.operators.requests import SERIES_KEY, get_servable_requests
from barsmith.operators.splits import PRICES
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.plans.ranking import top_n_per_group

# Client idle timeout between consecutive messages of a response.
IDLE_SECONDS = 5

MissingValueMode = Literal["compat", "null"]


def assemble_responses(
    messages: DataFrame, idle_seconds: float = IDLE_SECONDS
) -> DataFrame:
    """Concatenate each response's payloads into ``raw``, with a newline after every payload.

    This is the only output that stores a whole response in one row. Decoding does not need it.
    """
    bounds = find_response_bounds(digest_messages(messages), idle_seconds)
    cutoffs = bounds.select("request_id", "last_seq", "message_count", "completed")
    sorted_messages = sort_array(collect_set(struct("msg_seq", "payload")))
    return (
        lookup_join(messages, cutoffs, ["request_id"])
        .where("msg_seq <= last_seq")
        .groupBy("request_id", "message_count", "completed")
        .agg(
            min_by("symbol", "msg_seq").alias("symbol"),
            concat(array_join(sorted_messages["payload"], "\n"), lit("\n")).alias(
                "raw"
            ),
        )
        .select("request_id", "symbol", "raw", "message_count", "completed")
    )


def digest_messages(messages: DataFrame) -> DataFrame:
    """Replace each payload with the ``completes`` flag and first ``block`` needed for decoding."""
    payload = col("payload")
    extracted = {
        "completes": payloads.has_completion_marker(payload),
        "block": payloads.extract_first_block(payload),
    }
    return messages.withColumns(extracted).drop("payload")


def find_response_bounds(
    digests: DataFrame, idle_seconds: float = IDLE_SECONDS
) -> DataFrame:
    """Find where each response ends and whether it ``completed``, without shuffling any text."""

    def build_stop_flag(window: WindowSpec) -> dict[str, Column]:
        idle_time = col("recv_ts") - lag("recv_ts").over(window)
        should_stop = lag("completes").over(window) | (
            idle_time > seconds(idle_seconds)
        )
        return {"stopped": coalesce(should_stop, lit(False))}

    metadata = digests.select("request_id", "msg_seq", "recv_ts", "completes")
    return (
        OrderedGroups.of(metadata, ["request_id"], ["msg_seq"], drop_copies=True)
        .with_nearby(build_stop_flag, before=1)
        .with_running(stopped=(F.max, col("stopped")))
        .rows()
        .where("NOT stopped")
        .groupBy("request_id")
        .agg(
            expr("max(msg_seq) AS last_seq"),
            expr("max_by(recv_ts, msg_seq) AS last_recv_ts"),
            expr("count(*) AS message_count"),
            expr("max(completes) AS completed"),
        )
    )


def summarize_responses(
    digests: DataFrame, idle_seconds: float = IDLE_SECONDS
) -> DataFrame:
    """Return ``find_response_bounds`` plus the first ``block`` and that message's ``symbol``.

    Each map task emits at most one block per request, regardless of duplicates and updates.
    """
    sort_keys = [col("block").isNull(), "msg_seq"]
    first_blocks = top_n_per_group(digests, ["request_id"], sort_keys, 1, "place")
    bounds = find_response_bounds(digests, idle_seconds)
    # Both sides are already partitioned by request, and blocks are too large to broadcast.
    return bounds.join(first_blocks.hint("merge"), "request_id").selectExpr(
        *bounds.columns, "symbol", "if(msg_seq <= last_seq, block, NULL) AS block"
    )


def read_responses(
    messages: DataFrame, idle_seconds: float = IDLE_SECONDS
) -> DataFrame:
    """Summarize responses directly from the message log (see ``summarize_responses``)."""
    return summarize_responses(digest_messages(messages), idle_seconds)


def decode_entries(responses: DataFrame) -> DataFrame:
    """Decode each response's block into one row per entry, with null for unparseable values.

    ``pos`` is the entry's index in the block, and ``first_gap`` is the index of the first entry
    with an unparseable price or volume. It is computed before exploding the block to avoid a
    window and a shuffle.
    """
    value_count = len(OHLCV)

    def has_missing_value(entry: Column) -> Column:
        return size(array_compact(F.slice(entry, 2, value_count))) < value_count

    entries = transform(payloads.entry_texts(col("block")), payloads.entry_values)
    first_missing_pos = (
        nullif(array_position(transform("entries", has_missing_value), True), lit(0))
        - 1
    )
    return (
        responses.select(
            "request_id", "symbol", explode(array(entries)).alias("entries")
        )
        .withColumn("first_gap", first_missing_pos)
        .select(
            "request_id",
            "symbol",
            "first_gap",
            posexplode("entries").alias("pos", "entry"),
        )
        .select("request_id", "pos", "symbol", *_entry_columns(), "first_gap")
    )


def fill_missing_values(
    decoded: DataFrame, missing: MissingValueMode = "compat"
) -> DataFrame:
    """Apply a missing-value policy to the output of ``decode_entries``.

    With ``"compat"``, nulls become 0.0, and volume is 0.0 from the block's first missing value
    onward, even if that value is a price: such a series is assumed to have no volume data. With
    ``"null"``, nulls are preserved and other values are unaffected.
    """
    if missing not in ("compat", "null"):
        raise ValueError(f"missing must be 'compat' or 'null', not {missing!r}")
    if missing == "compat":
        filled_prices = {name: coalesce(name, lit(0.0)) for name in PRICES}
        decoded = decoded.withColumns(
            {**filled_prices, "volume": expr("if(pos >= first_gap, 0, volume)")}
        )
    return decoded.drop("first_gap")


def decode_bars(
    responses: DataFrame, missing: MissingValueMode = "compat"
) -> DataFrame:
    """Decode each response's first block into typed bars, dropping entries with no valid time."""
    return fill_missing_values(decode_entries(responses), missing).where(
        "datetime IS NOT NULL"
    )


def discarded_volumes(responses: DataFrame) -> DataFrame:
    """Return responses that lose valid volume to zero-filling, with the bar count and total lost."""
    return (
        decode_entries(responses)
        .where(is_finite("volume") & expr("volume <> 0 AND pos >= first_gap"))
        .where("datetime IS NOT NULL")
        .groupBy("request_id", "symbol")
        .agg(count("*").alias("bar_count"), F.sum("volume").alias("volume"))
    )


def extract_raw_values(responses: DataFrame) -> DataFrame:
    """Return each price and volume as raw ``text`` and parsed ``value``, for debugging zeros."""
    tokens = posexplode(payloads.split_entry_fields(col("entry"))).alias(
        "place", "text"
    )
    return (
        _explode_entries(responses)
        .select("request_id", "pos", tokens)
        .where("place > 0")
        .select(
            "request_id",
            "pos",
            get(lit(list(payloads.ENTRY_FIELDS)), "place").alias("field"),
            "text",
            lenient_double(col("text")).alias("value"),
        )
    )


def extract_raw_times(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return each entry's ``epoch_seconds`` and its ``datetime`` in ``tz`` (null if invalid)."""
    return (
        _explode_entries(responses)
        .select(
            "request_id",
            "pos",
            payloads.parse_entry_seconds(col("entry")).alias("epoch_seconds"),
        )
        .withColumn("datetime", epoch_to_timestamp(col("epoch_seconds"), tz))
    )


def audit_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``status``, bar count and message count for every request."""

    def has_valid_timestamp(entry: Column) -> Column:
        return epoch_to_timestamp(payloads.parse_entry_seconds(entry)).isNotNull()

    response_counts = responses.withColumn(
        "entries", payloads.entry_texts(col("block"))
    ).select(
        "request_id",
        "completed",
        "message_count",
        array_size("entries").alias("entry_count"),
        array_size(F.filter("entries", has_valid_timestamp)).alias("bar_count"),
    )
    status = """
        CASE WHEN message_count IS NULL THEN 'no_response'
             WHEN entry_count IS NULL THEN 'no_data'
             WHEN bar_count < entry_count THEN 'malformed'
             WHEN NOT completed THEN 'partial'
             ELSE 'ok' END
    """
    return requests.join(response_counts, "request_id", "left").selectExpr(
        "request_id",
        f"{status} AS status",
        "coalesce(bar_count, 0L) AS bar_count",
        "coalesce(message_count, 0L) AS message_count",
    )


def unfinished_calls(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the minimal set of calls to retry all servable requests with no completed response."""
    completed = find_response_bounds(digest_messages(messages)).where("completed")
    return (
        get_servable_requests(requests)
        .join(completed, "request_id", "left_anti")
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("n_bars").alias("n_bars"),
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )


def apply_series_updates(messages: DataFrame) -> DataFrame:
    """Merge each request's blocks and live updates, keeping the latest bar for each timestamp."""
    entries = flatten(transform("blocks", payloads.entry_texts))
    latest_entry = F.max(struct("msg_seq", "place", "symbol", *OHLCV))
    return (
        messages.where(col("payload").contains(payloads.BLOCK_OPENING))
        .select("request_id", "msg_seq", "symbol", "payload")
        .distinct()
        .withColumn("blocks", payloads.extract_all_blocks(col("payload")))
        .select(
            "request_id",
            "msg_seq",
            "symbol",
            posexplode(entries).alias("place", "text"),
        )
        .withColumn("entry", explode(array(payloads.entry_values(col("text")))))
        .select("request_id", "msg_seq", "place", "symbol", *_entry_columns())
        .where("datetime IS NOT NULL")
        .groupBy("request_id", "datetime")
        .agg(latest_entry.alias("last"), count("*").alias("versions"))
        .select("request_id", "datetime", "last.*", "versions")
        .select("request_id", *BAR_COLUMNS, "versions")
    )


def split_frames(messages: DataFrame) -> DataFrame:
    """Explode distinct messages into frames with ``frame_no``, declared ``length`` and ``body``."""
    frames = posexplode(payloads.extract_frames(col("payload"))).alias(
        "frame_no", "frame"
    )
    return (
        messages.distinct()
        .select("*", frames)
        .select("*", "frame.*")
        .drop("payload", "frame")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each frame's ``method`` and ``params``; both are null for pings and truncated frames."""
    document = col("document")
    return (
        split_frames(messages)
        .withColumn("document", parse_strict(col("body"), allow_nan=True))
        .withColumn("elements", array_at(document, "$.p"))
        .select(
            "request_id",
            "msg_seq",
            "frame_no",
            expr("try_cast(length AS bigint) <=> char_length(body) AS length_ok"),
            string_at(document, "$.m").alias("method"),
            array_size("elements").alias("param_count"),
            expr("transform(elements, p -> coalesce(string(p), 'null')) AS params"),
        )
    )


def _explode_entries(responses: DataFrame) -> DataFrame:
    entries = posexplode(payloads.entry_texts(col("block")))
    return responses.select("request_id", entries.alias("pos", "entry"))


def _entry_columns() -> list[Column]:
    """Return the ``datetime`` and OHLCV columns extracted from the numeric ``entry`` array."""
    timestamp = epoch_to_timestamp(get("entry", 0)).alias("datetime")
    values = (
        f"get(entry, {payloads.ENTRY_FIELDS.index(name)}) AS {name}" for name in OHLCV
    )
    return [timestamp, *map(expr, values)]
