"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.files import Folder

_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the application or enclosing ``scratch_scope`` exits."""
    return f"{_scope.get() or get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so a stream does not accumulate them."""
    folder = new_scratch_path(spark, "scope")
    cleanup = Folder(spark, folder).create_for_this_run()
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        cleanup()


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, to avoid recomputation.

    Unlike ``DataFrame.checkpoint``, the result has size statistics and supports column pruning.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_source_stats(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` while keeping size checks based on their source tables.

    Repeated values compress very well, so the materialized size alone would hide skewed groups.
    """
    # The empty union branch exposes the source tables to the size checks and is never executed.
    return materialize(rows, label).unionByName(rows.limit(0))


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _run_folders:
        folder = (
            f"{get_checkpoint_folder(spark).rstrip('/')}/barsmith-{uuid.uuid4().hex}"
        )
        Folder(spark, folder).create_for_this_run()
        _run_folders[app_id] = folder
    return _run_folders[app_id]
