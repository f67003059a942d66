"""Shared document expressions and helpers for passing input columns through an operator."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

# Per-document storage overhead for the ID and length.
HEADER_BYTES = 16

INPUT_PREFIX = "own:"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(name), lit(""))


def text_bytes() -> Column:
    """Return the UTF-8 byte length of a document's text, or 0 if it is null."""
    return zeroifnull(octet_length("text")).cast("bigint")


def stored_size() -> Column:
    """Return a document's stored size in bytes. It includes the header, so it is never 0."""
    return text_bytes() + HEADER_BYTES


def doc_key() -> Column:
    """Build a non-null join key that distinguishes documents with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def prefix_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Prefix input columns with ``INPUT_PREFIX`` to avoid collisions and add ``working_cols``."""
    input_cols = (_quoted_col(name).alias(INPUT_PREFIX + name) for name in df.columns)
    return df.select(*input_cols, *alias_columns(working_cols))


def restore_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``prefix_columns`` and append ``result_cols``, replacing columns of the same name."""
    names = (
        name.removeprefix(INPUT_PREFIX)
        for name in df.columns
        if name.startswith(INPUT_PREFIX)
    )
    input_cols = (
        _quoted_col(INPUT_PREFIX + name).alias(name)
        for name in names
        if name.lower() not in result_cols
    )
    return df.select(*input_cols, *alias_columns(result_cols))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row even if it is reused."""
    return transform(array(value), lambda bound: body(bound))[0]


def partitions_for(
    spark: SparkSession, n_bytes: float = 0, bytes_per_partition: int = 128 * 2**20
) -> int:
    """Return the session's shuffle partition count, increased if partitions would be too large."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(n_bytes // bytes_per_partition) + 1,
    )
