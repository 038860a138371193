"""Merge-on-read state for streams whose updates are scattered across a table: an append log and a merging view.

Merging on write would rewrite the whole table for every batch. Instead, each batch is reduced to one row per key
and appended, and readers derive the current state with a single SQL query over the log.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.named_tables import NamedTable, View
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming.batches import Reduction


@dataclass(frozen=True)
class LogBackedState:
    """State defined by a ``log``, a ``reduction`` to one row per key, and a SQL ``statement`` over ``{log}``."""

    log: StoredTable
    reduction: Reduction
    statement: str

    def read(self) -> DataFrame:
        """Return the state as of the last committed batch."""
        return self.log.spark.sql(self.statement, log=self.log.read())

    def show_as(self, view: NamedTable | None) -> None:
        """Register a snapshot of the current state as ``view`` in the Spark catalog, if a view is given."""
        if view:
            view.catalog.point(
                view.full_name, View(self.statement.format(log=self.log.as_sql()))
            )

    def fold(self) -> int:
        """Compact the log to one row per key and return the row count. Safe to call while the stream is running."""
        snapshot = self.log.version()
        return self.log.rewrite(snapshot, self.reduction(self.log.read(snapshot)))
