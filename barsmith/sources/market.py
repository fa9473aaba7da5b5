"""Batch and streaming readers for a folder of market data tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith.settings import configure_session
from barsmith.sources.files import Folder
from barsmith.sources.schemas import SCHEMAS


def _table(name: str) -> property:
    return property(lambda market: market.table(name), doc=f"The ``{name}`` table.")


class Market:
    """The input tables, loaded lazily from ``<folder>/<name>.parquet``.

    Each may be a single file or a folder of files. A DataFrame passed by keyword overrides that
    table, so tables can also come from a catalog, and streams from Kafka or any other source.
    """

    ticks = _table("ticks")
    bars = _table("bars")
    requests = _table("requests")
    messages = _table("messages")
    search_responses = _table("search_responses")
    instruments = _table("instruments")
    contracts = _table("contracts")
    splits = _table("splits")
    sessions = _table("sessions")
    exchanges = _table("exchanges")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
        self.spark = configure_session(spark)
        self.folder = folder
        self._tables = tables
        self._given = frozenset(tables)

    def table(self, name: str) -> DataFrame:
        """Return a table, reading it with its declared schema on first access."""
        if name not in self._tables:
            self._tables[name] = self.read(name)
        return self._tables[name]

    def files(self, name: str) -> DataFrame | None:
        """List the ``path``, ``length`` and ``modified`` time of a table's current files.

        Returns None for a table that was passed as a DataFrame.
        """
        if name in self._given:
            return None
        listing = self.spark.read.format("binaryFile").load(self._path(name))
        return listing.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def read(self, name: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read a table from all its current files, or only from ``files`` if given."""
        if name in self._given:
            return self._tables[name]
        reader = self.spark.read.schema(SCHEMAS[name])
        path = self._path(name)
        if files is None:
            return reader.parquet(path)
        if files and not Folder(self.spark, path).is_file():
            reader = reader.option("basePath", path)
        return reader.parquet(*files)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        if name in self._tables and self._tables[name].isStreaming:
            return self._tables[name]
        # Spark would otherwise skip a file that lands with a modification time over a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        path = self._path(name)
        if Folder(self.spark, path).is_file():
            # The file source rejects a single file's path, but accepts a glob that matches it.
            path = path.removesuffix("parquet") + "{parquet}"
        return reader.parquet(path)

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"
