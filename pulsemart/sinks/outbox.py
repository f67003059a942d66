"""Outbox of chat notifications awaiting delivery by a downstream service."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from pulsemart.functions.clock import month_start
from pulsemart.functions.frames import anti_join
from pulsemart.schemas import DATE, DOUBLE, STRING, TIMESTAMP, make_schema
from pulsemart.sinks.table import Table

_KEY = ("period_start", "metric")
_DETAIL_COLUMNS = {
    **{"metric": STRING, "value": DOUBLE, "deviation": DOUBLE, "link": STRING},
    **{"chart_table": STRING, "charts": ArrayType(STRING)},
}
_COLUMNS = {
    "period_start": TIMESTAMP,
    "chat": STRING,
    "message": STRING,
    **_DETAIL_COLUMNS,
    "month": DATE,
}


@dataclass(frozen=True)
class Outbox:
    """A notification queue, defined by its storage path and destination chat.

    The outbox is partitioned by ``kind``, so reports and alerts can be enqueued concurrently.
    """

    path: str
    chat: str

    def queue(self, kind: str, notifications: DataFrame) -> DataFrame:
        """Enqueue and return the notifications that are not already in the outbox.

        Each has a ``period_start`` and a ``message``. Alerts also have a ``metric``, ``value``,
        ``deviation`` and ``link``. The deduplication key is kind, period and metric. ``charts``
        lists chart keys from the table at ``chart_table``, in delivery order.
        """
        partition_path = f"{self.path}/kind={kind}"
        table = Table(
            notifications.sparkSession,
            partition_path,
            make_schema(**_COLUMNS),
            ("month",),
        )
        extra_columns = {"chat": lit(self.chat), "month": month_start("period_start")}
        for name in _DETAIL_COLUMNS.keys() - notifications.columns:
            extra_columns[name] = lit(None).cast(_DETAIL_COLUMNS[name])
        return table.append_new(notifications.withColumns(extra_columns), _KEY)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all queued notifications, including the ``kind`` column."""
        table = Table(
            spark, self.path, make_schema(kind=STRING, **_COLUMNS), ("kind", "month")
        )
        table.create_if_absent()
        return table.read().drop("month")

    def pending(self, receipts: DataFrame) -> DataFrame:
        """Return this chat's notifications that have no delivery receipt, oldest first."""
        queued_df = self.read(receipts.sparkSession).where(col("chat") == self.chat)
        return anti_join(queued_df, receipts, ["kind", *_KEY]).orderBy(*_KEY)
