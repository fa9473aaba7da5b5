"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in one task. Here non-skewed groups still use a standard
window, but skewed groups are range-partitioned into consecutive chunks. Each chunk is padded with
boundary rows or one row of running totals from the other chunks, then the same window is applied.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    spark_partition_id,
)

from barsmith.plans.copies import deduplicate_sorted, repartition_and_deduplicate
from barsmith.plans.ranking import top_n_per_group
from barsmith.plans.sizing import (
    repartition_by_keys,
    repartition_if_large,
    find_skewed_groups,
)
from barsmith.sources.scratch import materialize

_CHUNK_COLUMN = "_piece"
_OVERLAP_COLUMN = "_lent"
# Non-skewed groups vary in size, so leave room for several large ones in the same partition.
_HEADROOM = 2
# Rows are wider and more numerous before the ``thin`` transform than at the window stage.
_THINNING_HEADROOM = 2 * _HEADROOM

AggregateFn = Callable[[str], Column]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, in an ascending ``order`` that is unique within a group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    pieces: DataFrame | None = None
    piece_count: int = 0
    # Whether the chunks contain window results, which are materialized before repeated reads.
    windowed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        drop_copies: bool = False,
        thin: Transform | None = None,
    ) -> OrderedGroups:
        """Detect the skewed groups in ``df`` and range-partition them into chunks.

        ``sized_by`` is a cheaper DataFrame to scan with the same skewed groups. ``drop_copies``
        deduplicates on the key and order columns, with no extra shuffle for non-skewed groups.
        ``thin`` is a transform that keeps a subset of each group's rows. It also reuses the
        shuffle of non-skewed groups, and reduces skewed groups before they are chunked.
        """
        keys, order = tuple(keys), tuple(order)
        headroom = _THINNING_HEADROOM if thin else _HEADROOM if drop_copies else 1
        skew = find_skewed_groups(
            df if sized_by is None else sized_by, keys, headroom=headroom
        )
        unskewed_df = df if skew is None else df.where(~skew.condition)
        if drop_copies:
            unskewed_df = deduplicate_sorted(
                repartition_by_keys(unskewed_df, keys, headroom), keys, order
            )
        elif thin:
            unskewed_df = repartition_by_keys(unskewed_df, keys, headroom)
        else:
            unskewed_df = repartition_if_large(unskewed_df, keys)
        if thin:
            unskewed_df = thin(unskewed_df)
        if skew is None:
            return cls(keys, order, unskewed_df)

        chunks_df = df.where(skew.condition)
        if drop_copies:
            chunks_df = repartition_and_deduplicate(chunks_df, keys + order)
        if thin:
            chunks_df = thin(chunks_df)
        chunks_df = (
            chunks_df.repartitionByRange(skew.tasks, *keys, *order)
            .withColumn(_CHUNK_COLUMN, spark_partition_id())
            .sortWithinPartitions(*keys, *order)
        )
        # Range bounds are sampled, so materialize to ensure every reader sees the same chunks.
        return cls(
            keys, order, unskewed_df, materialize(chunks_df, "pieces"), skew.tasks
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.pieces is None:
            return self.whole
        return self.whole.unionByName(self.pieces.drop(_CHUNK_COLUMN))

    def aggregated(self, transform: Transform) -> DataFrame:
        """Aggregate within groups using ``transform``, without reshuffling non-skewed groups."""
        chunks_df = None if self.pieces is None else transform(self.pieces)
        return replace(self, whole=transform(self.whole), pieces=chunks_df).rows()

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows by ``condition``."""
        chunks_df = None if self.pieces is None else self.pieces.where(condition)
        return replace(self, whole=self.whole.where(condition), pieces=chunks_df)

    def with_nearby(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> OrderedGroups:
        """Add window columns that read up to ``before`` preceding and ``after`` following rows."""
        unskewed_df = self.whole.withColumns(dict(build_columns(self._window())))
        if self.pieces is None:
            return replace(self, whole=unskewed_df)

        chunks_df = self._stored_pieces()
        padded_df = chunks_df.withColumn(_OVERLAP_COLUMN, lit(False))
        if before:
            padded_df = padded_df.unionByName(self._lend_edge(chunks_df, before, desc))
        if after:
            padded_df = padded_df.unionByName(self._lend_edge(chunks_df, after, asc))
        return self._window_pieces(
            unskewed_df, padded_df, build_columns(self._window(_CHUNK_COLUMN))
        )

    def with_running(self, **aggregates: tuple[AggregateFn, Column]) -> OrderedGroups:
        """Add cumulative aggregates per group, specified as ``name=(aggregate, value)``.

        The aggregate must be ``F.sum``, ``F.min`` or ``F.max``, which can merge their own partial
        results. To get the latest value, use ``F.max`` of a struct with the order columns first.
        """

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }

        values = {name: value for name, (_, value) in aggregates.items()}
        start = Window.unboundedPreceding
        running_window = self._window().rowsBetween(start, 0)
        unskewed_df = self.whole.withColumns(values).withColumns(
            aggregate_over(running_window)
        )
        if self.pieces is None:
            return replace(self, whole=unskewed_df)

        chunks_df = self._stored_pieces().withColumns(
            {**values, _OVERLAP_COLUMN: lit(False)}
        )
        prior_chunks_window = (
            Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN).rowsBetween(start, -1)
        )
        prior_totals_df = (
            chunks_df.groupBy(*self.keys, _CHUNK_COLUMN)
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                {**aggregate_over(prior_chunks_window), _OVERLAP_COLUMN: lit(True)}
            )
        )
        padded_df = chunks_df.unionByName(prior_totals_df, allowMissingColumns=True)
        chunk_window = Window.partitionBy(*self.keys, _CHUNK_COLUMN).orderBy(
            desc(_OVERLAP_COLUMN), *self.order
        )
        return self._window_pieces(
            unskewed_df, padded_df, aggregate_over(chunk_window.rowsBetween(start, 0))
        )

    def with_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running(**{name: (F.sum, lit(1))})

    def with_size(self, name: str) -> OrderedGroups:
        """Add the row count of each group."""
        # Use the same ordering as the other windows to share their sort and buffer.
        group_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        unskewed_df = self.whole.withColumn(name, count("*").over(group_window))
        if self.pieces is None:
            return replace(self, whole=unskewed_df)
        counts_df = self.pieces.groupBy(*self.keys).agg(count("*").alias(name))
        # Safe to broadcast: one row per skewed group, so fewer rows than shuffle partitions.
        chunks_df = self.pieces.join(broadcast(counts_df), list(self.keys))
        return replace(self, whole=unskewed_df, pieces=chunks_df)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _lend_edge(
        self, chunks_df: DataFrame, num_rows: int, sort_fn: Callable[[str], Column]
    ) -> DataFrame:
        """Replicate ``num_rows`` boundary rows from one end of each chunk to chunks on that side.

        A chunk may be short or empty, so the targets hold the next ``num_rows`` boundary rows.
        """
        order = [sort_fn(name) for name in self.order]
        neighbor_window = (
            Window.partitionBy(*self.keys).orderBy(*order).rowsBetween(-num_rows, -1)
        )
        target_chunks = array_except(
            collect_set(_CHUNK_COLUMN).over(neighbor_window), array(_CHUNK_COLUMN)
        )
        return (
            top_n_per_group(
                chunks_df, [*self.keys, _CHUNK_COLUMN], order, num_rows, "_depth"
            )
            .withColumn("_takers", target_chunks)
            .withColumn(_CHUNK_COLUMN, explode("_takers"))
            .select(*chunks_df.columns, lit(True).alias(_OVERLAP_COLUMN))
        )

    def _stored_pieces(self) -> DataFrame:
        return materialize(self.pieces, "pieces") if self.windowed else self.pieces

    def _window_pieces(
        self,
        unskewed_df: DataFrame,
        padded_df: DataFrame,
        columns: Mapping[str, Column],
    ) -> OrderedGroups:
        # Force one partition per chunk. Spark would otherwise coalesce chunks that compress well.
        windowed_df = padded_df.repartitionById(
            self.piece_count, _CHUNK_COLUMN
        ).withColumns(dict(columns))
        chunks_df = windowed_df.where(~col(_OVERLAP_COLUMN)).drop(_OVERLAP_COLUMN)
        return replace(self, whole=unskewed_df, pieces=chunks_df, windowed=True)
