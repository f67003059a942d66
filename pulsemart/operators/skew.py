"""Joins for skewed data, where one account, such as a guest or help desk account, has most rows.

Adaptive query execution can't split a skewed join whose other side comes directly from an
aggregation, which is how per-user tables are built. This module detects and salts hot keys instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pulsemart.session import materialize

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_PIECE = 100_000
MAX_SALT_BUCKETS = 10_000

# Caps the broadcast list of hot keys. Any key outside the top 10,000 has less than 1/10,000 of
# the rows, and is still fully processed, without salting.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_BYTES = 32 * 2**20


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (``pieces``), or ``None`` if there are none."""
    hot_keys = materialize(_top_hot_keys(df.groupBy(*keys).count(), keys))
    return None if hot_keys.isEmpty() else hot_keys


def _top_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    hot_keys = counts.where(col("count") > ROWS_PER_PIECE).orderBy(desc("count"))
    num_buckets = least(ceil(col("count") / ROWS_PER_PIECE), lit(MAX_SALT_BUCKETS))
    return hot_keys.limit(MAX_HOT_KEYS).select(*keys, num_buckets.alias("pieces"))


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows. The latter is ``None`` if no key is hot."""
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return df, None
    return df.join(broadcast(hot_keys), key, "anti"), df.join(
        broadcast(hot_keys), key, "semi"
    )


@dataclass(frozen=True)
class Salting:
    """Salting strategy for a join on ``keys`` that spreads each hot key across several tasks."""

    keys: Sequence[str]
    hot: DataFrame | None = None

    @classmethod
    def measure(cls, skewed_df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Count rows per key and allocate salt buckets to the hot keys."""
        return cls(keys, find_hot_keys(skewed_df, keys))

    @classmethod
    def from_counts(cls, counts: DataFrame, keys: Sequence[str]) -> "Salting":
        """Build from a stored table with each key's row ``count``, avoiding the shuffle in ``measure``."""
        hot_keys = _top_hot_keys(counts, keys)
        return cls(keys, None if hot_keys.isEmpty() else materialize(hot_keys))

    @property
    def on(self) -> list[str]:
        """The join keys, including ``salt`` if there are hot keys."""
        return [*self.keys] if self.hot is None else [*self.keys, "salt"]

    def scatter(self, skewed_df: DataFrame) -> DataFrame:
        """Salt each row using a hash of its contents, so task retries are deterministic."""
        if self.hot is None:
            return skewed_df
        salt = pmod(xxhash64(*skewed_df.columns), col("pieces"))
        return self._with_pieces(skewed_df).withColumn("salt", salt).drop("pieces")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self.hot is None:
            return lookup_df
        salt = explode(sequence(lit(0).cast("bigint"), col("pieces") - 1))
        return self._with_pieces(lookup_df).withColumn("salt", salt).drop("pieces")

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join the salted ``skewed_df`` to the replicated ``lookup_df``."""
        return (
            self.scatter(skewed_df)
            .join(self.replicate(lookup_df), self.on, how)
            .drop("salt")
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.hot), list(self.keys), "left").fillna(
            {"pieces": 1}
        )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join distinct, possibly skewed rows to a table with few rows per key.

    ``skewed_df`` is read twice, so materialize it first if it is expensive to compute.
    """
    return Salting.measure(skewed_df, keys).join(skewed_df, lookup_df, how)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: eight bytes plus any variable-length content."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(8),
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        element_bytes = aggregate(
            value, lit(8), lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return 8 + zeroifnull(element_bytes)
    if isinstance(kind, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value))
    return lit(8)


def fits_broadcast(table: DataFrame, times: int = 1) -> bool:
    """Eagerly check whether ``table`` is small enough to broadcast the given number of ``times``.

    Each broadcast is first collected on the driver, so repeated broadcasts share one size limit.
    """
    row_bytes = _estimate_bytes(struct("*"), table.schema)
    return (
        times * (table.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if it passes ``fits_broadcast``."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, can_broadcast: bool
) -> DataFrame:
    """Left-join a table with one row per ``key``. ``can_broadcast`` is its ``fits_broadcast`` result."""
    if can_broadcast:
        return df.join(broadcast(table), key, "left")
    return salted_join(df, table, [key], "left")
