"""Micro-batch runner for streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, concat_ws, count, struct, to_json, xxhash64

from barsmith.sources.files import Folder
from barsmith.sources.scratch import scratch_scope

_STATIC_INPUTS_FILE = "standing_inputs.json"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a streaming query.

    By default the query processes the available files and stops. With ``every``, such as
    ``"5 minutes"``, it polls for new files at that interval until it is stopped.
    """

    every: str | None = None
    max_files_per_batch: int | None = 1000


def validate_static_inputs(
    spark: SparkSession, out: str, **static_inputs: DataFrame
) -> None:
    """Raise ValueError if the static inputs changed since the stream in ``out`` first started.

    Earlier rows were filtered or adjusted using the original inputs, so resuming with different
    ones would silently produce incorrect results.
    """
    checksum = concat_ws(":", count("*"), bit_xor(xxhash64(to_json(struct("*")))))
    current = {
        name: df.distinct().agg(checksum).first()[0]
        for name, df in static_inputs.items()
    }
    folder = Folder(spark, out)
    if not folder.has(_STATIC_INPUTS_FILE):
        folder.publish_text(_STATIC_INPUTS_FILE, json.dumps(current))
    expected = json.loads(folder.read_text(_STATIC_INPUTS_FILE))
    if changed := [name for name in current if current[name] != expected.get(name)]:
        raise ValueError(
            f"the {' and '.join(changed)} changed since the stream in {out} began;"
            " start it in a new folder"
        )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out: str,
    config: Pace,
) -> None:
    """Pass each micro-batch to ``process_batch``, resuming from the checkpoint under ``out``.

    Spark replays the uncommitted batch after a restart, so ``process_batch`` must be idempotent.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_in_scratch_scope).trigger(
        **trigger
    )
    query = writer.option("checkpointLocation", f"{out}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Folder(stream.sparkSession, f"{out}/checkpoint/commits").last_match(
        "[0-9]*"
    ):
        # No input files have arrived yet. Process an empty batch to create readable output tables.
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)
