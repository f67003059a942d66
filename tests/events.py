"""Helpers to build test log rows and convert them to DataFrames or Parquet files."""

import os
import time
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsemart.periods import as_utc
from pulsemart.schemas import FEED_LOG_SCHEMA, MESSAGE_LOG_SCHEMA
from pulsemart.sources.logs import LogPaths, Logs

RUN_DATE = date(2024, 1, 9)
YESTERDAY = date(2024, 1, 8)

_DEFAULT_PROFILE = {"gender": 1, "age": 30, "os": "iOS", "source": "ads"}


def january(day: int) -> date:
    return date(2024, 1, day)


def parse_timestamp(timestamp: str | datetime | None) -> datetime | None:
    """Parse a string as a UTC timestamp. Time-only strings like ``"10:05"`` use ``YESTERDAY``."""
    if not isinstance(timestamp, str):
        return timestamp
    return as_utc(
        datetime.fromisoformat(
            timestamp if "-" in timestamp else f"{YESTERDAY} {timestamp}"
        )
    )


def _make_log_row(
    user_id: int | None, timestamp: str | datetime | None, fields: dict
) -> dict:
    loaded_at = parse_timestamp(fields.get("loaded_at", timestamp))
    return {
        "user_id": user_id,
        "time": parse_timestamp(timestamp),
        **_DEFAULT_PROFILE,
        **fields,
        "loaded_at": loaded_at,
    }


def view(
    user_id: int | None, timestamp: str | datetime | None, **fields: object
) -> dict:
    return _make_log_row(user_id, timestamp, {"action": "view", **fields})


def like(
    user_id: int | None, timestamp: str | datetime | None, **fields: object
) -> dict:
    return _make_log_row(user_id, timestamp, {"action": "like", **fields})


def message(
    user_id: int | None,
    receiver_id: int | None,
    timestamp: str | datetime | None,
    **fields: object,
) -> dict:
    return _make_log_row(user_id, timestamp, {"receiver_id": receiver_id, **fields})


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from tuples in the schema's column order."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def _split_by_log(rows: Sequence[dict]) -> tuple[pa.Table, pa.Table]:
    feed = [row for row in rows if "action" in row]
    messages = [row for row in rows if "receiver_id" in row]
    return make_arrow_table(feed, FEED_LOG_SCHEMA), make_arrow_table(
        messages, MESSAGE_LOG_SCHEMA
    )


def make_logs(spark: SparkSession, rows: Sequence[dict]) -> Logs:
    """Build the feed and message logs from a mixed list of views, likes and messages."""
    feed, messages = _split_by_log(rows)
    return Logs.of(
        spark.createDataFrame(feed, FEED_LOG_SCHEMA),
        spark.createDataFrame(messages, MESSAGE_LOG_SCHEMA),
    )


def append_log_files(data_dir: Path, rows: Sequence[dict]) -> LogPaths:
    """Append one Parquet file to each log in ``data_dir``. Streams read files in append order."""
    paths = LogPaths.under(str(data_dir))
    for log_dir, table in zip(
        (Path(paths.feed), Path(paths.messages)), _split_by_log(rows), strict=True
    ):
        log_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(log_dir.iterdir()))
        temp_file = log_dir / ".part"
        pq.write_table(table, temp_file)
        os.utime(temp_file, (time.time() + file_index,) * 2)
        temp_file.rename(log_dir / f"part-{file_index}.parquet")
    return paths
