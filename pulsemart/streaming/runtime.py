"""Helpers for starting streaming queries that resume from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsemart.schemas import BIGINT, extend_schema
from pulsemart.session import SKETCH_SETTINGS, is_local, lent_settings
from pulsemart.sinks.table import ShuffleStrategy, Table

# Streaming defaults, unless overridden in the session. A query copies them when it starts.
STATE_SETTINGS = {
    **SKETCH_SETTINGS,
    # Use RocksDB because per-user state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def _build_stream_settings(spark: SparkSession, every: str | None) -> dict[str, str]:
    # A cluster may still be scaling up when the query starts, so use at least Spark's default.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 1 if is_local(spark) else 200
    )
    return {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Unload state stores in availableNow runs. Left open, they can crash the JVM on shutdown.
        "spark.sql.streaming.stateStore.unloadOnCommit": "false" if every else "true",
    }


def _start_query(
    writer: DataStreamWriter, table: Table, every: str | None
) -> LiveTable:
    """Start a query with trigger interval ``every``, or an ``availableNow`` trigger if unset.

    The checkpoint is stored in the table directory, since neither is usable without the other.
    """
    table.create_if_absent()
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with lent_settings(table.spark, _build_stream_settings(table.spark, every)):
        query = triggered_writer.option(
            "checkpointLocation", f"{table.path}/_checkpoint"
        ).start()
    return LiveTable(query, table)


def start_file_sink(stream: DataFrame, table: Table, every: str | None) -> LiveTable:
    """Append a stream's finalized rows to a table exactly once, using Spark's file sink."""
    writer = stream.writeStream.format("parquet").option("path", table.path)
    return _start_query(writer.partitionBy(*table.partition_by), table, every)


def start_foreach_batch(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
    mode: str = "update",
) -> LiveTable:
    """Pass each batch and its ID to ``process_batch``, which must be idempotent on replay."""
    return _start_query(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), table, every
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column. Partitioning by it lets a replayed batch overwrite its output."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def append_batches(stream: DataFrame, path: str, every: str | None) -> LiveTable:
    """Append an update-mode stream to a table exactly once, with one partition per batch."""
    schema = extend_schema(stream.schema, batch_id=BIGINT)
    table = Table(
        stream.sparkSession, path, schema, ("batch_id",), ShuffleStrategy.NONE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(with_batch_id(batch_df, batch_id))

    return start_foreach_batch(stream, table, process_batch, every)
