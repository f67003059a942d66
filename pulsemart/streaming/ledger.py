"""Queryable stream history, compacted so the file count doesn't grow with the number of batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pulsemart.schemas import BIGINT, INT, extend_schema
from pulsemart.sinks.table import ShuffleStrategy, Table
from pulsemart.streaming.runtime import with_batch_id

BATCHES_PER_FOLD = 16


@dataclass(frozen=True)
class Ledger:
    """Recent batches' entries plus a date-partitioned snapshot of older ones, compacted by ``fold``.

    Both rotate through a fixed set of slot partitions. There are enough slots that a batch never
    overwrites data it would need on replay.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]

    def enter(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's entries and return the full history. Only the new rows have its ID."""
        first = batch_id - batch_id % BATCHES_PER_FOLD
        if batch_id == first > 0:
            snapshot = self.fold(self._since(first - BATCHES_PER_FOLD, first - 1))
            self._base().replace_partitions(
                _with_batch_and_slot(snapshot, first - 1, _base_slot(first))
            )
        self._recent().replace_partitions(
            _with_batch_and_slot(entries, batch_id, _recent_slot(batch_id))
        )
        return self._since(first, batch_id)

    def _since(self, first: int, last: int) -> DataFrame:
        """Read the snapshot preceding batch ``first``, plus batches ``first`` through ``last``."""
        slot_col = col("slot")
        batch_col = col("batch_id")
        in_slot_range = slot_col.between(_recent_slot(first), _recent_slot(last))
        # An empty batch leaves stale data in its slot, so filter on the batch ID too.
        entries = (
            self._recent().read().where(in_slot_range & batch_col.between(first, last))
        )
        if first > 0:
            snapshot = (
                self._base()
                .read()
                .where((slot_col == _base_slot(first)) & (batch_col == first - 1))
            )
            entries = entries.unionByName(snapshot)
        return entries.drop("slot")

    def _recent(self) -> Table:
        return self._table("recent", ("slot",), ShuffleStrategy.NONE)

    def _base(self) -> Table:
        return self._table("base", ("slot", "event_date"), ShuffleStrategy.BALANCE)

    def _table(
        self, name: str, partition_by: tuple[str, ...], shuffle: ShuffleStrategy
    ) -> Table:
        schema = extend_schema(self.schema, batch_id=BIGINT, slot=INT)
        return Table(self.spark, f"{self.path}/{name}", schema, partition_by, shuffle)


def _recent_slot(batch_id: int) -> int:
    return batch_id % (2 * BATCHES_PER_FOLD)


def _base_slot(next_batch_id: int) -> int:
    return next_batch_id // BATCHES_PER_FOLD % 2


def _with_batch_and_slot(df: DataFrame, batch_id: int, slot: int) -> DataFrame:
    return with_batch_id(df, batch_id).withColumn("slot", lit(slot))
