"""Maintain a table of compact daily sketches for estimating distinct users over any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators.sketches import approx_rolling_users, segment_sketches
from pulsemart.periods import Period
from pulsemart.schemas import BINARY, DATE, STRING, make_schema
from pulsemart.session import SKETCH_SETTINGS, lent_settings
from pulsemart.sinks.table import Table
from pulsemart.sources.logs import LogSource

SKETCHES_SCHEMA = make_schema(
    service=STRING, event_date=DATE, os=STRING, source=STRING, sketch=BINARY
)


def update(
    spark: SparkSession,
    logs: LogSource,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Recompute sketches for a date range (all dates by default), leaving other partitions unchanged.

    Returns daily, weekly and monthly active users for all stored dates, estimated from the sketches alone.
    """
    period_logs = logs.read(spark).during(Period.of_days(first_day, last_day))
    table = Table(spark, path, SKETCHES_SCHEMA)
    with lent_settings(spark, SKETCH_SETTINGS):
        table.replace_partitions(segment_sketches(period_logs))
    return approx_rolling_users(table.read())
