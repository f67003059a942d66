"""Import a legacy store's logs and mart, with column mapping and control totals for validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    timestamp_seconds,
)
from pyspark.sql.types import StructType

from pulsemart.functions.frames import union_by_name
from pulsemart.plans.landing import land_log
from pulsemart.schemas import (
    FEED_EVENT_SCHEMA,
    FEED_LOG_SCHEMA,
    MART_SCHEMA,
    MESSAGE_EVENT_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    upcast_to_schema,
)
from pulsemart.sources.logs import LogPaths, with_event_date


@dataclass(frozen=True)
class LegacyStore:
    """Three Spark SQL source tables or ``(SELECT ...)`` subqueries, e.g. from a JDBC catalog.

    ``columns`` maps target column names to source column names where they differ.
    """

    feed: str
    messages: str
    mart: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, source: str, schema: StructType) -> DataFrame:
        """Read ``source`` and conform it to ``schema``, failing if a cast could lose data."""
        renames = {
            source_name: target_name
            for target_name, source_name in self.columns.items()
        }
        df = spark.sql(f"SELECT * FROM {source}").withColumnsRenamed(renames)
        return upcast_to_schema(df, schema, source)


@dataclass(frozen=True)
class MartTable:
    """The target mart's path, Spark file format and sort order within each partition."""

    path: str
    engine: str = "parquet"
    sort_key: Sequence[str] = ("event_date",)
    options: Mapping[str, str] = field(default_factory=dict)

    def replace_days(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions in ``df``, creating the table if needed, and read it back."""
        partitioned_df = df.repartition("event_date").sortWithinPartitions(
            "event_date", *self.sort_key
        )
        write_options = {**self.options, "partitionOverwriteMode": "dynamic"}
        partitioned_df.write.save(
            self.path, self.engine, "overwrite", "event_date", **write_options
        )
        return df.sparkSession.read.load(
            self.path, self.engine, MART_SCHEMA, **self.options
        )


def import_store(
    spark: SparkSession, store: LegacyStore, log_paths: LogPaths, mart: MartTable
) -> DataFrame:
    """Import all three tables and return per-column control totals from the target tables.

    All sources are validated before anything is written. The legacy store has no load timestamp,
    so ``loaded_at`` is set to the event time, or the Unix epoch if null. Reruns are idempotent.
    """
    feed = store.read(spark, store.feed, FEED_EVENT_SCHEMA)
    messages = store.read(spark, store.messages, MESSAGE_EVENT_SCHEMA)
    mart_history = mart.replace_days(store.read(spark, store.mart, MART_SCHEMA))
    loaded_at = coalesce("time", timestamp_seconds(lit(0)))
    for log, schema, path in (
        (feed, FEED_LOG_SCHEMA, log_paths.feed),
        (messages, MESSAGE_LOG_SCHEMA, log_paths.messages),
    ):
        land_log(with_event_date(log.withColumn("loaded_at", loaded_at)), schema, path)
    return union_by_name(
        _control_totals(
            "feed_actions", log_paths.read_feed(spark), FEED_EVENT_SCHEMA, store
        ),
        _control_totals(
            "message_actions",
            log_paths.read_messages(spark),
            MESSAGE_EVENT_SCHEMA,
            store,
        ),
        _control_totals("mart_history", mart_history, MART_SCHEMA, store),
    )


def _control_totals(
    table_name: str, df: DataFrame, schema: StructType, store: LegacyStore
) -> DataFrame:
    totals = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(store.columns.get(name, name)).alias("source_column"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in schema.names
    ]
    return df.agg(array(*totals).alias("totals")).select(inline("totals"))
