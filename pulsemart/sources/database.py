"""Read from a SQL database over JDBC."""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from pulsemart.periods import Period, as_utc
from pulsemart.schemas import FEED_EVENT_SCHEMA, MESSAGE_EVENT_SCHEMA, upcast_to_schema
from pulsemart.sources.logs import Logs, LogSource, with_event_date

SETTING_PREFIX = "spark.pulsemart.jdbc."
ENV_VAR_PREFIX = "PULSEMART_JDBC_"

DEFAULT_CONNECTIONS = 8


class DatabaseNotConfigured(LookupError):
    """Raised when no JDBC URL is set in the Spark config or the environment."""


def setting(spark: SparkSession, name: str) -> str | None:
    """Return the config ``spark.pulsemart.jdbc.<name>``, or else ``$PULSEMART_JDBC_<NAME>``."""
    conf_value = spark.conf.get(SETTING_PREFIX + name, None)
    return conf_value or os.environ.get(ENV_VAR_PREFIX + name.upper())


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and maximum number of parallel connections.

    ``table_options`` is appended to each CREATE TABLE, e.g. to set an engine and a sort key.
    """

    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    table_options: str = ""

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build from the url, user, password, connections and table_options settings."""
        get_setting = partial(setting, spark)
        if not get_setting("url"):
            raise DatabaseNotConfigured(
                f"set {SETTING_PREFIX}url or {ENV_VAR_PREFIX}URL"
            )
        credentials = {
            name: get_setting(name)
            for name in ("user", "password")
            if get_setting(name)
        }
        connections = int(get_setting("connections") or DEFAULT_CONNECTIONS)
        return cls(
            get_setting("url"),
            credentials,
            connections,
            get_setting("table_options") or "",
        )

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC options for ``table`` in this database."""
        base_options = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
        }
        return {**base_options, **self.credentials}


def _jdbc_reader(
    spark: SparkSession, database: Database, table: str
) -> DataFrameReader:
    return spark.read.format("jdbc").options(
        **database.options(table), fetchsize="10000"
    )


def read_jdbc_partitioned(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    partition_column: str,
    bounds: tuple[object, object] | None = None,
) -> DataFrame:
    """Read a table or a ``(SELECT ...) alias`` in parallel and validate it against ``schema``.

    The read is split into equal ranges of ``partition_column`` between ``bounds``, which default
    to its min and max. Bounds only control partitioning: out-of-range rows and nulls are read too.
    """
    unpartitioned_df = upcast_to_schema(
        _jdbc_reader(spark, database, table).load(), schema, table
    )
    lower, upper = bounds or _query_bounds(spark, database, table, partition_column)
    if lower is None:
        return unpartitioned_df
    options = {
        "partitionColumn": partition_column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
    }
    return upcast_to_schema(
        _jdbc_reader(spark, database, table).options(**options).load(), schema, table
    )


def quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    """Quote a column name for the database's SQL dialect."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
    return dialect.quoteIdentifier(column)


def _query_bounds(
    spark: SparkSession, database: Database, table: str, column: str
) -> tuple:
    quoted = quote_identifier(spark, database, column)
    query = f"(SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest FROM {table}) extent"
    return tuple(_jdbc_reader(spark, database, query).load().first())


def _to_local_time(timestamp: datetime) -> datetime:
    """Convert to the system time zone, which JDBC uses. Spark would use the session time zone."""
    return as_utc(timestamp).astimezone().replace(tzinfo=None)


def extract_log(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    period: Period,
) -> DataFrame:
    """Read a log table's events in ``period``, range-partitioned by time across connections.

    The time filter is pushed down, but all grouping stays in Spark because many databases ignore
    case or trailing spaces when comparing strings.
    """
    is_bounded = period.start and period.end
    bounds = (
        (_to_local_time(period.start), _to_local_time(period.end))
        if is_bounded
        else None
    )
    log_df = read_jdbc_partitioned(spark, database, table, schema, "time", bounds)
    return with_event_date(log_df.where(period.holds("time")))


@dataclass(frozen=True)
class _RangePartitionedLogs(Logs):
    """Logs that are re-read with new partition bounds for each requested period.

    With bounds that span the full history, a single day would be read over one connection.
    """

    reread: Callable[[Period], Logs]

    def during(self, period: Period) -> Logs:
        return self.reread(period)


@dataclass(frozen=True)
class DatabaseLogs(LogSource):
    """Log source backed by tables, views or ``(SELECT ...) alias`` in the configured database.

    The ``feed_table`` and ``messages_table`` settings override the names. A subquery can rename
    columns, and narrower integer types are upcast. Reads are partitioned over the requested period.

    These tables have no arrival timestamp, so ``loaded_at`` is set to the time of the read.
    """

    feed: str = "feed_actions"
    messages: str = "message_actions"

    def read_feed(self, spark: SparkSession) -> DataFrame:
        return self.read_feed_during(spark, Period())

    def read_messages(self, spark: SparkSession) -> DataFrame:
        return self._read_messages_during(spark, Period())

    def read(self, spark: SparkSession) -> Logs:
        def read_period(period: Period) -> Logs:
            return Logs(
                self.read_feed_during(spark, period),
                self._read_messages_during(spark, period),
            )

        return _RangePartitionedLogs(
            self.read_feed(spark), self.read_messages(spark), read_period
        )

    def read_feed_during(self, spark: SparkSession, period: Period) -> DataFrame:
        return self._read(
            spark, setting(spark, "feed_table") or self.feed, FEED_EVENT_SCHEMA, period
        )

    def _read_messages_during(self, spark: SparkSession, period: Period) -> DataFrame:
        table = setting(spark, "messages_table") or self.messages
        return self._read(spark, table, MESSAGE_EVENT_SCHEMA, period)

    @staticmethod
    def _read(
        spark: SparkSession, table: str, schema: StructType, period: Period
    ) -> DataFrame:
        log_df = extract_log(
            spark, Database.from_settings(spark), table, schema, period
        )
        return with_event_date(
            log_df.select(*schema.names, current_timestamp().alias("loaded_at"))
        )
