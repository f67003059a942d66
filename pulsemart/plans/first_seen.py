"""Track each user's first and last active date so that cohort queries avoid a full history scan."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart import storage
from pulsemart.operators.retention import first_seen, merge_first_seen
from pulsemart.schemas import BIGINT, DATE, STRING, TIMESTAMP, make_schema
from pulsemart.sinks.table import ShuffleStrategy, Table
from pulsemart.sources.arrivals import ManifestStore
from pulsemart.sources.logs import LogPaths, Logs

FIRST_SEEN_SCHEMA = make_schema(
    service=STRING,
    user_id=BIGINT,
    start_date=DATE,
    last_date=DATE,
    events=BIGINT,
    last_loaded_at=TIMESTAMP,
)


def _table(spark: SparkSession, path: str) -> Table:
    table = Table(spark, path, FIRST_SEEN_SCHEMA, ("service",), ShuffleStrategy.NONE)
    table.create_if_absent()
    return table


def apply_increment(new_logs: Logs, path: str, increment_id: str) -> DataFrame:
    """Merge new log rows into the table, unless ``increment_id`` has already been applied.

    The result does not depend on how rows are split into increments or on the order in which
    increments are applied. Returns the full table.
    """
    table = _table(new_logs.feed.sparkSession, path)
    # The journal holds only the latest increment, so mark it applied before the next replaces it.
    if last_increment_id := table.recover():
        storage.make_dirs(table.spark, f"{path}/_applied/{last_increment_id}")
    if increment_id not in storage.list_dir(table.spark, f"{path}/_applied"):
        table.rewrite(
            lambda: merge_first_seen(table.read(), first_seen(new_logs)), increment_id
        )
    return table.read()


def update(spark: SparkSession, log_paths: LogPaths, path: str) -> DataFrame:
    """Merge the log files added since the last update and return the full table."""
    manifests = ManifestStore(spark, f"{path}/_arrivals")
    for last_increment_id in manifests.increments()[-1:]:
        apply_increment(
            manifests.read(manifests.files_of(last_increment_id)),
            path,
            last_increment_id,
        )
    increment_id = manifests.next_name()
    new_files = manifests.unread(log_paths.read(spark))
    if any(new_files.values()):
        manifests.record(increment_id, new_files)
        apply_increment(manifests.read(new_files), path, increment_id)
    return _table(spark, path).read()
