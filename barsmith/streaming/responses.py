"""Streaming jobs that track history requests through the socket log.

A request is re-evaluated from all its logged events whenever a new one arrives, so arrival order
does not matter. Timeouts are measured in event time, using the latest timestamp in the log.
Requests that can still time out are stored in ``<out>/waiting`` and re-evaluated with every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from barsmith.functions.payloads import has_completion_marker
from barsmith.functions.times import moment, seconds
from barsmith.operators.responses import (
    IDLE_SECONDS,
    decode_bars,
    digest_messages,
    summarize_responses,
)
from barsmith.plans.joins import lookup_join
from barsmith.sources.ledgers import Ledger
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import Table
from barsmith.streaming.runner import Pace, run_stream

# Maximum time a request may take to complete.
DEADLINE_SECONDS = 60


def stream_responses(
    market: Market, out: str, pace: Pace = Pace(), idle_seconds: float = IDLE_SECONDS
) -> DataFrame:
    """Write each request's bars to ``<out>/bars`` on response completion or idle timeout."""
    bars = Table(market.spark, f"{out}/bars", ["request_id"], col("request_id"))

    def evaluate_responses(digests: DataFrame) -> DataFrame:
        idle_deadline = when(
            ~col("completed"), col("last_recv_ts") + seconds(idle_seconds)
        )
        return summarize_responses(digests, idle_seconds).withColumn(
            "open_until", idle_deadline
        )

    def upsert_bars(responses: DataFrame) -> None:
        # A late message can retract bars that were already written.
        retractions = responses if bars.version else None
        bars.upsert(decode_bars(responses.where("NOT is_open")), retractions)

    digests = digest_messages(market.stream("messages", pace.max_files_per_batch))
    _stream_call_outcomes(
        digests, ["request_id", "msg_seq"], evaluate_responses, upsert_bars, out, pace
    )
    return bars.read()


def stream_response_status(
    market: Market,
    out: str,
    pace: Pace = Pace(),
    deadline_seconds: float = DEADLINE_SECONDS,
) -> DataFrame:
    """Join requests to their messages and maintain each request's status in ``<out>/status``.

    A request is ``waiting`` until it is ``completed`` or misses its deadline, in which case it
    becomes ``timed_out``, or ``no_response`` if no message arrived in time.
    """
    statuses = Table(market.spark, f"{out}/status", ["request_id"], col("request_id"))
    status_expr = """
        CASE WHEN completed_at IS NOT NULL THEN 'completed'
             WHEN is_open THEN 'waiting'
             WHEN message_count = 0 THEN 'no_response'
             ELSE 'timed_out' END AS status
    """

    def upsert_statuses(outcomes: DataFrame) -> None:
        statuses.upsert(
            outcomes.selectExpr(
                "request_id", status_expr, "message_count", "completed_at"
            )
        )

    requests = market.stream("requests", pace.max_files_per_batch).selectExpr(
        "request_id", "true AS is_request", "0L AS msg_seq", "requested_at AS recv_ts"
    )
    messages = market.stream("messages", pace.max_files_per_batch).select(
        "request_id",
        lit(False).alias("is_request"),
        "msg_seq",
        "recv_ts",
        has_completion_marker(col("payload")).alias("completes"),
    )
    _stream_call_outcomes(
        requests.unionByName(messages, allowMissingColumns=True),
        ["request_id", "is_request", "msg_seq"],
        lambda events: _count_messages_within_deadline(
            events, seconds(deadline_seconds)
        ),
        upsert_statuses,
        out,
        pace,
    )
    return statuses.read()


def _count_messages_within_deadline(events: DataFrame, deadline: Column) -> DataFrame:
    """Return each request's message count and completion time within the deadline."""
    requests = events.where("is_request").select(
        "request_id",
        col("recv_ts").alias("start"),
        (col("recv_ts") + deadline).alias("end"),
    )
    on_time_messages = lookup_join(
        events.where("NOT is_request"), requests, ["request_id"]
    ).where(col("recv_ts").between(col("start"), col("end")))
    return (
        requests.unionByName(on_time_messages, allowMissingColumns=True)
        .groupBy("request_id", "end")
        .agg(
            expr("count(msg_seq) AS message_count"),
            expr("min(recv_ts) FILTER (WHERE completes) AS completed_at"),
        )
        .withColumn("open_until", when(col("completed_at").isNull(), col("end")))
    )


def _stream_call_outcomes(
    events: DataFrame,
    key: list[str],
    evaluate: Callable[[DataFrame], DataFrame],
    write_outcomes: Callable[[DataFrame], None],
    out: str,
    pace: Pace,
) -> None:
    """Stream ``events`` and write the updated outcome of every affected request.

    ``evaluate`` aggregates all events of a set of requests into one row per request, with its
    timeout timestamp in ``open_until``, or null. ``write_outcomes`` receives those rows with
    ``is_open`` added and must be idempotent. When a bounded input ends, open requests are closed.
    """
    ledger = Ledger(events.sparkSession, f"{out}/seen_events", key, col("request_id"))
    pending = Table(events.sparkSession, f"{out}/waiting")

    def update_outcomes(is_open: Column, progress: dict) -> None:
        request_ids = ledger.unread(pending).select("request_id")
        if pending.version:
            request_ids = request_ids.union(pending.read())
        logged_events = lookup_join(
            ledger.near(request_ids),
            request_ids.distinct(),
            ["request_id"],
            "left_semi",
        )
        outcomes = materialize(evaluate(logged_events), "calls").withColumn(
            "is_open", is_open.eqNullSafe(True)
        )
        write_outcomes(outcomes)
        pending.replace(
            outcomes.where("is_open").select("request_id"), ledger.mark | progress
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        ledger.admit(batch)
        if ledger.is_ahead_of(pending):
            previous_event_time = moment(pending.progress.get("clock", "0001-01-01"))
            max_time_expr = greatest(F.max("recv_ts"), previous_event_time).cast(
                "string"
            )
            (event_time,) = ledger.unread(pending).agg(max_time_expr).first()
            update_outcomes(
                col("open_until") >= moment(event_time), {"clock": event_time}
            )

    run_stream(events, process_batch, out, pace)
    if pace.every is None and not pending.read().isEmpty():
        update_outcomes(lit(False), {})
