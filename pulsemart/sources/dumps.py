r"""Parse text dumps of the logs: unquoted TSV, one event per line, with ``\N`` for null.

Parsing is strict. Spark's casts would accept ``" 7"`` as a number and ``"2024-01-08"`` as a
timestamp, but in a dump those indicate corruption, so such lines are quarantined for repair.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, IntegralType, TimestampType

from pulsemart.functions.labels import map_lookup
from pulsemart.schemas import EVENT_SCHEMAS
from pulsemart.sources.parquet import file_stream_reader

NULL_MARKER = r"\N"

_COLUMN_TYPES = {
    field.name: field.dataType for schema in EVENT_SCHEMAS.values() for field in schema
}
_RAW_COLUMNS = {name: f"{name}_text" for name in _COLUMN_TYPES}

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str
) -> DataFrame:
    raw_df = reader.schema("value STRING, service STRING").text(path, lineSep=line_sep)
    return raw_df.select(
        col("_metadata.file_path").alias("file_name"),
        "service",
        col("value").alias("line"),
    )


def read_dump_files(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines of the text files in ``folder/service=feed`` and ``folder/service=messenger``."""
    return _read_lines(spark.read, path, line_sep)


def stream_dump_files(
    spark: SparkSession, path: str, line_sep: str = "\n", max_files: int | None = None
) -> DataFrame:
    """Stream the same lines as ``read_dump_files``, at most ``max_files`` files per batch."""
    return _read_lines(file_stream_reader(spark, max_files), path, line_sep)


def _raw_field(name: str) -> Column:
    """Return a field's raw text by its position in the service's schema, or null if missing."""
    positions = {
        service: schema.names.index(name)
        for service, schema in EVENT_SCHEMAS.items()
        if name in schema.names
    }
    raw = get("fields", map_lookup("service", positions))
    return when(raw != NULL_MARKER, raw)


def _parse_field(raw: Column, data_type: DataType) -> Column:
    """Parse a raw field as ``data_type``, returning null if it is malformed."""
    if isinstance(data_type, IntegralType):
        return when(raw.rlike(_INTEGER_PATTERN), raw.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return when(
            raw.rlike(_TIMESTAMP_PATTERN), concat(raw, lit("Z")).try_cast(data_type)
        )
    return raw


def _has_parse_error(base_type: type[DataType]) -> Column:
    """Check whether any non-null field of ``base_type`` failed to parse."""
    names = [
        name
        for name, data_type in _COLUMN_TYPES.items()
        if isinstance(data_type, base_type)
    ]
    return reduce(or_, [isnull(name) & isnotnull(_RAW_COLUMNS[name]) for name in names])


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed fields and a rejection ``reason``, which is null for valid lines."""
    field_count = map_lookup(
        "service", {service: len(schema) for service, schema in EVENT_SCHEMAS.items()}
    )
    parse_error = when(_has_parse_error(IntegralType), "bad_number").when(
        _has_parse_error(TimestampType), "bad_time"
    )
    parsed_cols = [
        _parse_field(col(_RAW_COLUMNS[name]), data_type).alias(name)
        for name, data_type in _COLUMN_TYPES.items()
    ]
    return (
        lines.withColumn("fields", split("line", "\t"))
        .withColumns(
            {raw_name: _raw_field(name) for name, raw_name in _RAW_COLUMNS.items()}
        )
        # Use a generator to parse each line once. Plain columns would be re-parsed in every filter.
        .select("*", inline(array(struct(*parsed_cols))))
        .withColumn(
            "reason",
            when(size("fields") == field_count, parse_error).otherwise("bad_shape"),
        )
        .drop("fields", *_RAW_COLUMNS.values())
    )


def valid_events(parsed_df: DataFrame, service: str) -> DataFrame:
    """Return one service's valid lines, projected to its event schema."""
    is_valid = (col("service") == service) & col("reason").isNull()
    return parsed_df.where(is_valid).select(*EVENT_SCHEMAS[service].names)


def invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their rejection reasons."""
    return parsed_df.where(col("reason").isNotNull()).drop(*_COLUMN_TYPES)


def count_lines_by_file(parsed_df: DataFrame) -> DataFrame:
    """Count the total, accepted and rejected lines per file."""
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(col("reason").isNull()).alias("accepted"),
        count("reason").alias("rejected"),
    )
