"""Data quality checks for the logs: invalid values, duplicates, gaps and late-arriving events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)

from pulsemart.functions.clock import day_start, floor_time, shift_timestamp, utc_date
from pulsemart.functions.frames import union_by_name
from pulsemart.functions.labels import GENDERS, age_group
from pulsemart.functions.measures import measure_condition, sum_columns
from pulsemart.operators.quantiles import exact_quantiles
from pulsemart.operators.retention import SOURCES
from pulsemart.periods import QUARTER_HOUR, REPORT_DELAY
from pulsemart.session import materialize, materialize_as_table, small_tasks
from pulsemart.sources.logs import Logs

# Number of 64-bit words in the prefilter bitmap. Including keys, they take at most 16 MB.
SCREEN_WORDS = 2**20


def _quality_checks() -> dict[str, Column]:
    """Return the row-level conditions the mart and reports rely on, keyed by violation name."""
    is_message = measure_condition("messages")
    return {
        "bad_user": col("user_id") != 0,
        "null_time": col("time").isNotNull(),
        "bad_action": is_message
        | measure_condition("views")
        | measure_condition("likes"),
        "bad_receiver": ~is_message | (col("receiver_id") != 0),
        "bad_gender": col("gender").isin(*GENDERS),
        "bad_age": age_group(col("age")).isNotNull(),
        "missing_os": col("os") != "",
        "bad_source": col("source").isin(*SOURCES),
    }


def audit(logs: Logs) -> DataFrame:
    """Count quality check violations and exact duplicates per service and load date.

    The result is materialized eagerly, with the number of tasks scaled to the size of the logs.
    """
    events = logs.events().drop("event_date")
    group_keys = ["service", utc_date("loaded_at").alias("load_date")]
    checks = _quality_checks()
    violation_counts = [
        F.sum(when(is_valid, 0).otherwise(1)).alias(name)
        for name, is_valid in checks.items()
    ]
    totals = events.groupBy(*group_keys).agg(
        count("*").alias("row_count"), *violation_counts
    )
    sums = sum_columns("row_count", *checks, "repeats")
    n_rows = events.count()
    with small_tasks(events.sparkSession, grouped_rows=n_rows):
        duplicates = (
            _duplicate_candidates(events, n_rows)
            .groupBy(*events.columns)
            .agg(count("*").alias("copies"))
            .groupBy(*group_keys)
            .agg(F.sum(col("copies") - 1).alias("repeats"))
        )
        return materialize(
            union_by_name(totals, duplicates).groupBy("service", "load_date").agg(*sums)
        )


def _duplicate_candidates(log: DataFrame, n_rows: int) -> DataFrame:
    """Return a subset of the log's ``n_rows`` rows containing every copy of each duplicated row.

    Most rows are unique and can be ruled out by hash, using far less space than full rows.
    """
    hashed = log.withColumn("row_hash", xxhash64(*log.columns))
    duplicate_hashes = materialize_as_table(
        hashed.groupBy("row_hash").count().where(col("count") > 1)
    )
    # If most rows are duplicates, the bitmap would use more space than it saves.
    if 2 * duplicate_hashes.agg(*sum_columns("count")).first()[0] > n_rows:
        return log
    return _prefilter_by_hash(hashed, duplicate_hashes.drop("count")).drop("row_hash")


def inventory(logs: Logs) -> DataFrame:
    """Summarize the logs per service and day. Rows with a null time are grouped on a null date."""
    return (
        logs.events()
        .groupBy("service", "event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def collapse_redeliveries(log: DataFrame) -> DataFrame:
    """Deduplicate redelivered events, keeping the earliest ``loaded_at`` and a ``copies`` count."""
    event_cols = [column for column in log.columns if column != "loaded_at"]
    return log.groupBy(*event_cols).agg(
        F.min("loaded_at").alias("loaded_at"), count("*").alias("copies")
    )


def _prefilter_by_hash(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter ``log`` with a single-hash Bloom filter built from ``candidates``."""
    event_hash = xxhash64(*candidates.columns)
    word_index = pmod(shiftright(event_hash, 6), SCREEN_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(event_hash, 64).cast("int")
    )
    bitmap = candidates.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    is_bit_set = (word_index == col("word")) & (col("bits").bitwiseAND(mask) != 0)
    return log.join(broadcast(bitmap), is_bit_set, "left_semi")


def missing_events(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Return the distinct ``candidates`` absent from ``log``, matching on all candidate columns.

    Uses a single aggregation instead of an anti-join so that rows are deduplicated before the
    shuffle. A fixed-size bitmap filters out most non-matching log rows, with no false negatives.
    """
    event_cols = candidates.columns
    log = _prefilter_by_hash(log, candidates)
    return (
        candidates.withColumn("logged", lit(False))
        .unionByName(log.select(*event_cols, lit(True).alias("logged")))
        .groupBy(*event_cols)
        .agg(bool_or("logged").alias("logged"))
        .where(~col("logged"))
        .drop("logged")
    )


def lateness(logs: Logs) -> DataFrame:
    """Compute ingestion delay quantiles (in seconds) and missed deadlines per service and day."""
    group_keys = ["service", "event_date"]
    loaded_at = col("loaded_at")
    delay = (unix_micros(loaded_at) - unix_micros("time")) / 1e6
    poll_deadline = shift_timestamp(floor_time("time"), QUARTER_HOUR)
    report_deadline = shift_timestamp(day_start("event_date"), REPORT_DELAY)
    histogram = materialize(
        logs.events()
        .where(col("time").isNotNull())
        .groupBy(*group_keys, delay.alias("delay"))
        .agg(
            count("*").alias("weight"),
            count_if(loaded_at > poll_deadline).alias("missed_poll"),
            count_if(loaded_at > report_deadline).alias("missed_report"),
        )
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("weight").alias("events"), *sum_columns("missed_poll", "missed_report")
    )
    quantiles = {"delay_p50": 0.5, "delay_p99": 0.99, "delay_max": 1.0}
    return totals.join(
        exact_quantiles(histogram, group_keys, "delay", quantiles), group_keys
    )
