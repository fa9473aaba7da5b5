"""Versioned output tables with atomic commits.

Every write goes to a new folder under the table's path and becomes visible when a small manifest
that lists it is published. Nothing is overwritten or deleted, so readers always see the last
committed version and a failed job can simply be rerun::

    <path>/_versions/0000000002.json
    <path>/v1-3fa85f64/*.parquet
    <path>/v2-9c1d07be/*.parquet

Upserts are merge-on-read: only changed rows are written, superseding older rows with the same key.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when
from pyspark.sql.types import StructType

from barsmith.plans.joins import broadcast_if_small
from barsmith.plans.sizing import has_small_input
from barsmith.sources.files import Folder

log = logging.getLogger(__name__)

_VERSION = "_version"
_ZONE = "_zone"
_REMOVED = "_removed"
# This many segments of one tier are compacted into one of the next, to limit the segment count.
_FOLDERS_PER_TIER = 16
# Lookups use an IN filter for up to this many zones, and a min/max range per segment beyond that.
_MAX_TRACKED_ZONES = 1024


@dataclass(frozen=True)
class _Segment:
    """Metadata for one data folder of a table, including statistics for data skipping."""

    folder: str
    version: int
    rows: int
    first_zone: int | None
    last_zone: int | None
    overrides: bool
    tier: int

    def spans(self, zone: int) -> bool:
        return self.rows > 0 and self.first_zone <= zone <= self.last_zone


class Table:
    """A table snapshot taken on open, plus this instance's own commits. Single writer only.

    ``key`` names the non-null columns that ``upsert`` matches on. ``zone`` is an integer
    expression used for data skipping, typically a day number, and must be the same for all rows
    of a key. Lookups read only the segments and row groups that overlap the requested zones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        zone: Column | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._zone = zone
        self._versions = Folder(spark, f"{self.path}/_versions")
        latest_manifest = self._versions.last_match("*.json")
        self._state: dict[str, Any] = {
            "version": 0,
            "key": list(key),
            "zoned": zone is not None,
            "options": {"format": "parquet"},
            "progress": {},
            "segments": [],
        }
        if latest_manifest:
            self._state = json.loads(self._versions.read_text(latest_manifest))
        self._segments = [_Segment(**fields) for fields in self._state["segments"]]
        if key and list(key) != self.key:
            raise ValueError(
                f"the table at {self.path} has the key {self.key}, not {list(key)}"
            )

    @property
    def key(self) -> list[str]:
        return self._state["key"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def progress(self) -> Mapping[str, Any]:
        """The writer's position in its input, committed atomically with the data."""
        return self._state["progress"]

    @property
    def folders(self) -> list[str]:
        """The folders that make up this version. See ``set_aside_superseded`` for the others."""
        return [f"{self.path}/{segment.folder}" for segment in self._segments]

    def read(self) -> DataFrame:
        """Return the current rows."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._visible(self._segments)

    def written_after(self, version: int) -> DataFrame:
        """Return the current rows that were committed after ``version``."""
        newer_segments = [
            segment for segment in self._segments if segment.version > version
        ]
        return self._visible(newer_segments, col(_VERSION) > version)

    def near(self, df: DataFrame) -> DataFrame:
        """Return the current rows, pruned to the zones in ``df``. May include extra rows.

        A single very late row adds only its own zone to the scan, not every zone since then.
        """
        all_rows = self.read()
        if self._zone is None or has_small_input(all_rows):
            return all_rows
        zone_rows = (
            df.select(self._zone.alias(_ZONE))
            .dropna()
            .distinct()
            .take(_MAX_TRACKED_ZONES + 1)
        )
        zones = [zone for (zone,) in zone_rows]
        if len(zones) <= _MAX_TRACKED_ZONES:
            segments = [
                segment for segment in self._segments if any(map(segment.spans, zones))
            ]
            return self._visible(segments, col(_ZONE).isin(zones))

        def get_zone_range(segment: _Segment) -> Column:
            zone = when(
                self._zone.between(segment.first_zone, segment.last_zone), self._zone
            )
            return when(F.count(zone) > 0, array(F.min(zone), F.max(zone)))

        ranges = df.agg(*map(get_zone_range, self._segments)).first()
        segments = [
            segment
            for segment, bounds in zip(self._segments, ranges, strict=True)
            if bounds
        ]
        range_filters = (col(_ZONE).between(*bounds) for bounds in ranges if bounds)
        return self._visible(segments, reduce(or_, range_filters, lit(False)))

    def match(self, df: DataFrame, zones_from: DataFrame | None = None) -> DataFrame:
        """Left join ``df`` to the table by key, adding the existing row as the struct ``stored``.

        ``df`` must have the table's schema. ``zones_from`` is a DataFrame that covers the same
        zones as ``df`` but is cheaper to compute.
        """
        if not self.version:
            return df.withColumn("stored", when(lit(False), struct(*df.columns)))
        stored = self.near(df if zones_from is None else zones_from)
        return df.join(
            stored.select(*self.key, struct("*").alias("stored")), self.key, "left"
        )

    def replace(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None, **options: Any
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        ``options`` are passed to ``DataFrameWriter.save``, e.g. ``partitionBy`` or ``format``.
        """
        self._state["options"] = {"format": "parquet", **options}
        segment = self._write(self._stamp(df) if self.key else df, overrides=False)
        self._commit([segment], progress)
        return segment.rows

    def append(self, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._add(self._stamp(df), overrides=False, progress=None)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Delete the stored rows of every key in ``df`` or ``removed``, and insert ``df``."""
        changes = self._stamp(df)
        if removed is not None:
            tombstones = self._stamp(removed.select(*self.key), removed=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(changes, overrides=True, progress=progress)

    def set_aside_superseded(self) -> None:
        """Move the folders of superseded versions and failed writes to ``<path>.superseded``.

        Tools that scan the whole path then see each row once. Nothing is deleted: the owner or a
        storage lifecycle rule can expire that location. Call this only when no reader still needs
        an earlier version. Files and folders not named like segments are left in place.
        """
        root = Folder(self.spark, self.path)
        active_folders = {seg.folder for seg in self._segments}
        for name in root.matches("v*-*"):
            name_match = re.fullmatch(r"v([0-9]+)-[0-9a-f]{8}", name)
            if (
                name_match
                and int(name_match[1]) <= self.version
                and name not in active_folders
            ):
                root.move(name, Folder(self.spark, f"{self.path}.superseded"))

    def _stamp(self, df: DataFrame, removed: bool = False) -> DataFrame:
        if self._state["zoned"] and self._zone is None:
            raise ValueError(
                f"the table at {self.path} must be opened with its zone to be changed"
            )
        zone = (lit(0) if self._zone is None else self._zone).cast("long")
        return df.withColumns(
            {_VERSION: lit(self.version + 1), _ZONE: zone, _REMOVED: lit(removed)}
        )

    def _add(
        self, df: DataFrame, overrides: bool, progress: Mapping[str, Any] | None
    ) -> None:
        if not self.key:
            raise ValueError(
                f"the table at {self.path} has no key, so it can only be replaced"
            )
        segment = self._write(df, overrides)
        if segment.rows or not self.version:
            non_empty = [existing for existing in self._segments if existing.rows]
            self._commit(self._merge_tail([*non_empty, segment]), progress)
        elif progress:
            self._commit(self._segments, progress)

    def _merge_tail(self, segments: list[_Segment]) -> list[_Segment]:
        """Compact the newest segments whenever they fill a tier, and return the updated list."""
        older = segments[:-_FOLDERS_PER_TIER]
        tail = segments[-_FOLDERS_PER_TIER:]
        if len(tail) < _FOLDERS_PER_TIER or tail[0].tier != tail[-1].tier:
            return segments
        overrides = any(segment.overrides for segment in tail)
        compacted = self._write(self._newest(tail), overrides, tail[0].tier + 1)
        return self._merge_tail([*older, compacted])

    def _write(self, df: DataFrame, overrides: bool, tier: int = 0) -> _Segment:
        version = self.version + 1
        folder = f"v{version}-{uuid.uuid4().hex[:8]}"
        zone = col(_ZONE) if self.key else lit(0)
        if self.key:
            df = df.sortWithinPartitions(_ZONE)
        observation = Observation()
        metrics = (
            F.count("*").alias("rows"),
            F.min(zone).alias("first"),
            F.max(zone).alias("last"),
        )
        writer = df.observe(observation, *metrics).write
        writer.save(f"{self.path}/{folder}", **self._state["options"])
        self._state["schema"] = df.schema.jsonValue()
        stats = observation.get
        return _Segment(
            folder,
            version,
            stats["rows"],
            stats["first"],
            stats["last"],
            overrides,
            tier,
        )

    def _commit(
        self, segments: list[_Segment], progress: Mapping[str, Any] | None
    ) -> None:
        state = {
            **self._state,
            "version": self.version + 1,
            "progress": {**self.progress, **(progress or {})},
            "segments": [asdict(segment) for segment in segments],
        }
        self._versions.publish_text(f"{state['version']:010}.json", json.dumps(state))
        self._state, self._segments = state, segments

    def _scan(self, segments: list[_Segment], condition: Column | None) -> DataFrame:
        if not segments:
            return self._scan(self._segments[:1], None).limit(0)
        reader = self.spark.read.schema(StructType.fromJson(self._state["schema"]))
        paths = [f"{self.path}/{segment.folder}" for segment in segments]
        df = reader.load(paths, **self._state["options"])
        return df if condition is None else df.where(condition)

    def _newest(
        self, segments: list[_Segment], condition: Column | None = None
    ) -> DataFrame:
        """Return the rows of ``segments`` that are not superseded by a later segment among them."""
        upsert_segments = [segment for segment in segments[1:] if segment.overrides]
        if not upsert_segments:
            return self._scan(segments, condition)
        changes_by_key = self._scan(upsert_segments, condition).groupBy(*self.key)
        latest_versions = changes_by_key.agg(F.max(_VERSION).alias("_newest"))
        # Rows in the last segment are always the latest, so they can skip the anti join.
        older_df = self._scan(segments[:-1], condition)
        last_df = self._scan(segments[-1:], condition)
        key_conditions = [col(f"old.{name}") == col(f"new.{name}") for name in self.key]
        retained_df = older_df.alias("old").join(
            broadcast_if_small(latest_versions).alias("new"),
            [*key_conditions, col("_newest") > col(_VERSION)],
            "left_anti",
        )
        return retained_df.unionByName(last_df)

    def _visible(
        self, segments: list[_Segment], condition: Column | None = None
    ) -> DataFrame:
        df = self._newest(segments, condition)
        return (
            df.where(~col(_REMOVED)).drop(_VERSION, _ZONE, _REMOVED) if self.key else df
        )


def overwrite_table(df: DataFrame, path: str, **options: Any) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path)
    log.info("wrote %d rows to %s", table.replace(df, **options), path)
    return table.read()


def report_rejected_rows(df: DataFrame, path: str, description: str) -> None:
    """Write a job's rejected rows to ``path`` and log their count."""
    count = Table(df.sparkSession, path).replace(df)
    log.log(
        logging.WARNING if count else logging.INFO,
        "%d %s, listed in %s",
        count,
        description,
        path,
    )
