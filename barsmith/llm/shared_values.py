"""Distribute values built by some tasks to all tasks through shared storage."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import SparkSession

from barsmith.llm.batches import Batches
from barsmith.llm.gzip_files import resolve_uri
from barsmith.sources.files import Folder


class SharedValue:
    """A value that each worker lazily builds with ``loader`` from the Parquet folder at ``path``.

    Only the URI and loader are broadcast. A worker caches the value while it holds the broadcast.
    """

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[Batches], Any]
    ):
        self._source = spark.sparkContext.broadcast(
            _Source(Folder(spark, path).uri, loader)
        )

    @property
    def value(self) -> Any:
        return self._source.value.loaded

    def destroy(self) -> None:
        self._source.destroy()


@dataclass
class _Source:
    uri: str
    load: Callable[[Batches], Any]

    @cached_property
    def loaded(self) -> Any:
        return self.load(self._batches())

    def _batches(self) -> Batches:
        filesystem, folder = resolve_uri(self.uri)
        for file_info in filesystem.get_file_info(FileSelector(folder)):
            if file_info.extension == "parquet":
                with filesystem.open_input_file(file_info.path) as file:
                    yield from pq.ParquetFile(file).iter_batches(use_threads=False)
