"""Spark session defaults, and checkpoint and scratch storage in a cluster-wide shared directory."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Sketches are at most 16 KB, so a task can hold thousands before the sort-based fallback is needed.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}

# In a sort or aggregation, log rows take about 15 times their Parquet size in memory.
TASK_BYTES = 32 * 2**20
TASK_ROWS = 500_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_DEFAULTS = {
    **SKETCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch can generate more than the default 100 classes, forcing all to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with library defaults. Master and resources come from ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll(list({**_DEFAULTS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession, grouped_rows: int = 0) -> Iterator[None]:
    """Temporarily limit input and shuffle partitions to about ``TASK_BYTES``.

    Intended for stages that buffer all their input. Smaller configured sizes are preserved.
    Spark never splits aggregation partitions, so pass the aggregation's row count as
    ``grouped_rows`` to get at least one shuffle partition per ``TASK_ROWS`` rows.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_conf = {key: spark.conf.get(key, None) for key in _PARTITION_SIZE_SETTINGS}
    overrides = {
        key: TASK_BYTES
        for key, size in original_conf.items()
        if not size or parse_bytes(size) > TASK_BYTES
    }
    num_partitions = math.ceil(grouped_rows / TASK_ROWS)
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)):
        original_conf[_SHUFFLE_PARTITIONS_SETTING] = spark.conf.get(
            _SHUFFLE_PARTITIONS_SETTING, None
        )
        overrides[_SHUFFLE_PARTITIONS_SETTING] = num_partitions
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session may go without the setting. It gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pulsemart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage for the outputs of one ad hoc run."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/pulsemart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that the optimizer has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, and joins multiply estimates. In
    iterative self-joins, the estimates quickly grow to millions of digits and stall planning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *branches: Callable[[], object]) -> list:
    """Run independent branches of a job concurrently and return their results in order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [pool.submit(inherit_job_group(branch)) for branch in branches]
        return [future.result() for future in futures]
