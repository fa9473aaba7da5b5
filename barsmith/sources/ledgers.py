"""Input deduplication for exactly-once processing of redelivered and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.plans.joins import lookup_join
from barsmith.sources.tables import Table


class Ledger(Table):
    """An append-only table of the distinct input rows seen so far.

    ``admit`` is idempotent. A downstream table consumes ``unread`` rows and commits ``mark`` with
    each update, so a failure between the ledger write and the downstream write loses no data.
    """

    @property
    def mark(self) -> dict[str, int]:
        """The progress marker that a downstream table commits after processing all rows."""
        return {"ledger_version": self.version}

    def admit(self, df: DataFrame) -> None:
        """Append the rows with new keys. Rows that share a key must be exact duplicates."""
        new_rows = df.distinct()
        if self.version:
            # Filter to the batch's keys first to avoid shuffling the stored rows.
            batch_keys = df.select(*self.key).distinct()
            stored_keys = self.near(df).select(*self.key)
            seen_keys = lookup_join(stored_keys, batch_keys, self.key, "left_semi")
            new_rows = new_rows.join(seen_keys, self.key, "left_anti")
        self.append(new_rows.select(*df.columns))

    def is_ahead_of(self, downstream: Table) -> bool:
        """Return whether the ledger has commits that ``downstream`` has not processed."""
        return self.version > downstream.progress.get("ledger_version", 0)

    def unread(self, downstream: Table) -> DataFrame:
        """Return the rows that ``downstream`` has not processed."""
        return self.written_after(downstream.progress.get("ledger_version", 0))
