"""Partitioned Parquet tables readable by any Spark job, with fault-tolerant write operations."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists, lit
from pyspark.sql.types import StructType

from pulsemart import storage
from pulsemart.functions.frames import union_by_name, anti_join
from pulsemart.functions.measures import sum_columns
from pulsemart.schemas import STRING, extend_schema, require_schema
from pulsemart.session import materialize, small_tasks

# Number of write tasks for a summary table, regardless of cluster size.
SUMMARY_WRITERS = 8


class ShuffleStrategy(Enum):
    """How rows are repartitioned before a write to limit the number of output files."""

    # One file per partition. For summaries, which don't grow with the number of users or events.
    GATHER = auto()
    # Evenly sized files. For large writes that span many partitions.
    BALANCE = auto()
    # No shuffle: each task writes its own rows. For large writes into a few partitions.
    NONE = auto()


def _overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema and layout. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("event_date",)
    shuffle: ShuffleStrategy = ShuffleStrategy.GATHER

    def create_if_absent(self) -> None:
        """Create the table directory if it does not exist."""
        storage.make_dirs(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def partition_values(self) -> list[str]:
        """List the top-level partition values as they appear in the directory names."""
        prefix = f"{self.partition_by[0]}="
        names = storage.list_dir(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the top-level partitions, such as dates, whose values appear in ``df``."""
        self.create_if_absent()
        if not self.partition_values():
            return self.read().limit(0)
        partition_col = col(self.partition_by[0]).cast("string")
        affected_partitions = [
            value for (value,) in df.select(partition_col).distinct().collect()
        ]
        partition_filter = partition_col.isin(
            [value for value in affected_partitions if value is not None]
        )
        if None in affected_partitions:
            partition_filter |= partition_col.isNull()
        return self.read().where(partition_filter)

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Not idempotent: repeated calls write duplicate rows."""
        writer = self._laid_out(df).write.mode("append").partitionBy(*self.partition_by)
        with self._task_sizes(df):
            writer.parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return the rows whose key does not already exist in their partition."""
        source_df = materialize(df)
        new_df = materialize(
            anti_join(source_df, self.read_partitions_of(source_df), keys)
        )
        self.append(new_df)
        return new_df

    def replace_partitions(
        self, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``.

        ``prepartitioned_df`` holds additional rows, already partitioned, that skip the shuffle.
        """
        output_df = self._laid_out(df)
        if prepartitioned_df is not None:
            output_df = output_df.unionByName(self._conformed(prepartitioned_df))
        with self._task_sizes(df):
            _overwrite_partitions(output_df, self.path, self.partition_by)

    def rewrite(
        self, build_fn: Callable[[], DataFrame], change_id: str | None = None
    ) -> None:
        """Overwrite partitions with rows that ``build_fn`` derives from this same table.

        The rows can't be recomputed after a partial write, so they are staged in a write-ahead
        journal, and the next rewrite replays any pending entry. Pass a ``change_id`` to make
        retries idempotent: the rewrite is skipped if it matches the last applied ID.
        """
        change_id = change_id or uuid.uuid4().hex
        self.create_if_absent()
        if self.recover() != change_id:
            # The journal has a single partition, so each entry fully overwrites the previous one.
            metadata_columns = {"change": lit(change_id), "slot": lit(0)}
            journal_df = self._conformed(build_fn()).withColumns(metadata_columns)
            _overwrite_partitions(journal_df, self._bookkeeping("journal"), ["slot"])
            storage.write_note(self.spark, self._bookkeeping("journalled"), change_id)
            self.recover()

    def recover(self) -> str:
        """Replay the last committed journal entry if pending, and return its change ID, if any."""
        change_id = storage.read_text(self.spark, self._bookkeeping("journalled"))
        if change_id and change_id != storage.read_text(
            self.spark, self._bookkeeping("applied")
        ):
            reader = self.spark.read.schema(extend_schema(self.schema, change=STRING))
            journal_df = reader.parquet(self._bookkeeping("journal"))
            self.replace_partitions(journal_df.where(col("change") == change_id))
            storage.write_note(self.spark, self._bookkeeping("applied"), change_id)
        return change_id

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows that match on ``keys``."""
        source_df = materialize(self._conformed(df))
        self.rewrite(
            lambda: anti_join(
                self.read_partitions_of(source_df), source_df, keys
            ).unionByName(source_df)
        )

    def accumulate(
        self,
        deltas_df: DataFrame,
        measures: Sequence[str],
        change_id: str,
        **derived: Column,
    ) -> DataFrame:
        """Add signed deltas to ``measures``, once per ``change_id``, and return the net deltas.

        ``derived`` columns are recomputed from the totals, and all other columns form the grouping
        key. Rows whose measures are all zero are dropped, but a change must not empty an entire
        partition.
        """
        keys = [
            column
            for column in self.schema.names
            if column not in (*measures, *derived)
        ]
        has_nonzero_measure = exists(array(*measures), lambda count: count != 0)

        def sum_by_key(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*keys)
                .agg(*sum_columns(*measures))
                .where(has_nonzero_measure)
            )

        def merge_deltas() -> DataFrame:
            return sum_by_key(
                union_by_name(self.read_partitions_of(net_df), net_df)
            ).withColumns(derived)

        net_df = materialize(sum_by_key(deltas_df))
        self.rewrite(merge_deltas, change_id)
        return net_df

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``."""
        self.create_if_absent()
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(
                f"{f.name} {f.dataType.simpleString()}" for f in self.schema
            )
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING parquet "
                f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION :path",
                args={
                    "name": name,
                    "path": storage.qualify_path(self.spark, self.path),
                },
            )
        self.spark.catalog.recoverPartitions(name)

    def _bookkeeping(self, name: str) -> str:
        return f"{self.path}/_rewrites/{name}"

    def _conformed(self, df: DataFrame) -> DataFrame:
        require_schema(df, self.schema, self.path)
        return df.select(*self.schema.names)

    def _task_sizes(self, df: DataFrame) -> AbstractContextManager:
        """Limit task size for ``BALANCE`` writes, as each task sorts all its rows by partition."""
        return (
            small_tasks(df.sparkSession)
            if self.shuffle is ShuffleStrategy.BALANCE
            else nullcontext()
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = self._conformed(df)
        if self.shuffle is ShuffleStrategy.GATHER:
            return df.repartition(SUMMARY_WRITERS, *self.partition_by)
        # Only AQE can split a skewed partition. Without it, a single task would write all of it.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if self.shuffle is ShuffleStrategy.BALANCE and aqe_enabled:
            return df.hint("rebalance", *self.partition_by)
        return df


def write_run_result(df: DataFrame, path: str, **partition_spec: object) -> DataFrame:
    """Write a small job result to its run's partition, overwriting any previous attempt.

    ``partition_spec`` maps partition columns to values, such as ``run_date=...``. Returns the
    run's rows, read back from storage.
    """
    output_df = df.withColumns(
        {name: lit(value) for name, value in partition_spec.items()}
    )
    table = Table(df.sparkSession, path, output_df.schema, tuple(partition_spec))
    table.replace_partitions(output_df)
    stored_df = table.read()
    for name, value in partition_spec.items():
        stored_df = stored_df.where(col(name) == value)
    return stored_df.drop(*partition_spec)
