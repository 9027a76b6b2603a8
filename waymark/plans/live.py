"""Base class for tables that are updated incrementally, one batch at a time.

A batch (or delivery) is any set of raw events, such as a daily load or a micro-batch, including late and duplicate
rows. After each batch, the table equals a full recompute over all events so far. Batch IDs increase monotonically.
Reapplying an ID is idempotent: it only completes the work left by an interrupted attempt.

Each state table is sorted by its lookup key (a date or an ID), so a small batch scans little data.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waymark.session import use_utc
from waymark.sources.changelog import ChangeLog


class LiveTable(ABC):
    """An incrementally maintained result ``table``, stored with its supporting state in a dedicated ``folder``."""

    table: ChangeLog
    needs_text = False

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark, self.folder = spark, folder

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Apply one batch of events. Raise ``ValueError`` if an earlier batch is only partially committed."""
        last_versions = {
            max((v for v in log.versions() if v < batch_id), default=-1)
            for log in self._change_logs()
        }
        if len(last_versions) > 1:
            raise ValueError(
                f"delivery {max(last_versions)} to {self.folder} was left unfinished; apply it again first"
            )
        self._take_in(events, batch_id)

    def read(self) -> DataFrame:
        """Return the result over all fully committed batches."""
        return self.table.read()

    def compact(self) -> None:
        """Compact the result and state change logs to keep reads cheap."""
        for log in self._change_logs():
            log.compact()

    @abstractmethod
    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        """Commit the batch to every change log, with ``table`` committed last."""

    def _stored(
        self,
        name: str,
        schema: StructType,
        keys: list[str] | None = None,
        order: str = "",
        then_by: Sequence[str] = (),
    ) -> ChangeLog:
        return ChangeLog(
            self.spark, f"{self.folder}/{name}", schema, keys, order, then_by
        )

    def _change_logs(self) -> Iterator[ChangeLog]:
        for attr in vars(self).values():
            if isinstance(attr, ChangeLog):
                yield attr
            elif isinstance(attr, LiveTable):
                yield from attr._change_logs()
