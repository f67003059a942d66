"""Ingest text dumps as they arrive, quarantining malformed lines and counting lines per file."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsemart.functions.measures import sum_columns
from pulsemart.schemas import (
    BIGINT,
    DATE,
    EVENT_SCHEMAS,
    FEED,
    MESSENGER,
    STRING,
    make_schema,
    extend_schema,
)
from pulsemart.sinks.table import ShuffleStrategy, Table
from pulsemart.sources.dumps import (
    validate_lines,
    invalid_lines,
    count_lines_by_file,
    valid_events,
)
from pulsemart.sources.logs import Logs, with_event_date
from pulsemart.streaming.runtime import LiveTable, start_foreach_batch, with_batch_id

_QUARANTINE_SCHEMA = make_schema(
    file_name=STRING, service=STRING, line=STRING, reason=STRING
)
_FILE_COUNTS_SCHEMA = make_schema(
    file_name=STRING, line_count=BIGINT, accepted=BIGINT, rejected=BIGINT
)


@dataclass(frozen=True)
class DumpStore:
    """Output directory for dumps: one table per log, a quarantine table and per-file counts."""

    spark: SparkSession
    path: str

    def load(self, lines: DataFrame, every: str | None = None) -> LiveTable:
        """Ingest a stream of ``file_name``, ``service`` and ``line``, each file exactly once."""
        for table in (*map(self._events, EVENT_SCHEMAS), self._quarantine):
            table.create_if_absent()
        return start_foreach_batch(
            lines, self._tallies, self._load_batch, every, mode="append"
        )

    def logs(self) -> Logs:
        """Return the events parsed from all valid lines."""
        return Logs(self._events(FEED).read(), self._events(MESSENGER).read())

    def quarantine(self) -> DataFrame:
        """Return all raw malformed lines with their source file and rejection reason."""
        return self._quarantine.read()

    def ledger(self) -> DataFrame:
        """Return the total, accepted and rejected line counts per file across all batches."""
        return (
            self._tallies.read()
            .groupBy("file_name")
            .agg(*sum_columns(*_FILE_COUNTS_SCHEMA.names[1:]))
        )

    def _load_batch(self, lines: DataFrame, batch_id: int) -> None:
        parsed_df = validate_lines(lines).persist()
        try:
            for service in EVENT_SCHEMAS:
                events = with_event_date(valid_events(parsed_df, service))
                self._events(service).replace_partitions(
                    with_batch_id(events, batch_id)
                )
            self._quarantine.replace_partitions(
                with_batch_id(invalid_lines(parsed_df), batch_id)
            )
            self._tallies.replace_partitions(
                with_batch_id(count_lines_by_file(parsed_df), batch_id)
            )
        finally:
            parsed_df.unpersist()

    def _table(self, name: str, schema: StructType) -> Table:
        schema = extend_schema(schema, batch_id=BIGINT)
        return Table(
            self.spark,
            f"{self.path}/{name}",
            schema,
            ("batch_id",),
            ShuffleStrategy.NONE,
        )

    def _events(self, service: str) -> Table:
        table = self._table(
            service, extend_schema(EVENT_SCHEMAS[service], event_date=DATE)
        )
        return replace(
            table,
            partition_by=("event_date", "batch_id"),
            shuffle=ShuffleStrategy.BALANCE,
        )

    @property
    def _quarantine(self) -> Table:
        return self._table("quarantine", _QUARANTINE_SCHEMA)

    @property
    def _tallies(self) -> Table:
        return self._table("ledger", _FILE_COUNTS_SCHEMA)
