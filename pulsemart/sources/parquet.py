"""Batch and streaming readers for Parquet tables."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pulsemart import storage
from pulsemart.schemas import require_schema


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_schema: StructType | None = None,
) -> DataFrame:
    """Read a table, validate it against ``schema`` and select the declared columns.

    Columns in ``optional_schema`` are validated and selected if present. A directory with no
    files yet is read as an empty table.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema).parquet(path)
    # A partition column with only the null partition is inferred as void, so treat it as missing.
    typed_names = [name for name, data_type in df.dtypes if data_type != "void"]
    optional_fields = [
        field for field in optional_schema or [] if field.name in typed_names
    ]
    expected_schema = StructType([*schema, *optional_fields])
    require_schema(df, expected_schema, path)
    return df.select(*expected_schema.names)


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a stream reader, limited to ``max_files`` files per batch if set."""
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, at most ``max_files`` per batch."""
    read_table(spark, path, schema)
    if storage.is_file(spark, path):
        # The file source only accepts directories and globs, so turn the file name into a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        file_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(path)
        .select(*schema.names)
    )
