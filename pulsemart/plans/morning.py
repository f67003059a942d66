"""Resumable pipeline that runs the three morning jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pulsemart.plans import app_report, daily_mart, feed_report
from pulsemart.schemas import BIGINT, DATE, STRING, make_schema
from pulsemart.sinks.outbox import Outbox
from pulsemart.sinks.table import Table
from pulsemart.sources.logs import LogSource

RUN_LOG_SCHEMA = make_schema(
    run_date=DATE, step=STRING, row_count=BIGINT, first_date=DATE, last_date=DATE
)


def run(
    spark: SparkSession,
    source: LogSource,
    output_dir: str,
    outbox: Outbox,
    run_date: date,
) -> DataFrame:
    """Load the mart and build both reports under ``output_dir``, skipping completed steps.

    Each completed step is logged in ``output_dir/runs`` with its row count and date range. Steps
    are idempotent, so a failure between running a step and logging it is safe. Returns the run's
    log entries, with a ``status`` of ``ran`` or ``skipped`` for this call.

    Incremental state is also stored under ``output_dir``, so runs after the first read only the
    last week of logs and newly ingested data.
    """
    steps = {
        "mart": lambda path: daily_mart.load_day(
            spark, source, path, run_date, f"{output_dir}/profiles"
        ),
        "feed_report": lambda path: feed_report.run(
            spark, source, path, outbox, run_date
        ),
        "app_report": lambda path: app_report.run(
            spark,
            source,
            path,
            outbox,
            run_date,
            first_seen_path=f"{output_dir}/first_seen",
        ),
    }
    run_log = Table(spark, f"{output_dir}/runs", RUN_LOG_SCHEMA, ("run_date", "step"))
    run_log.create_if_absent()
    is_current_run = col("run_date") == run_date
    completed_steps = [
        entry.step for entry in run_log.read().where(is_current_run).collect()
    ]

    for name, step in steps.items():
        if name not in completed_steps:
            entry = step(f"{output_dir}/{name}").agg(
                count("*").alias("row_count"),
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
            )
            run_log.replace_partitions(
                entry.withColumns({"run_date": lit(run_date), "step": lit(name)})
            )

    status = when(col("step").isin(completed_steps), "skipped").otherwise("ran")
    return run_log.read().where(is_current_run).withColumn("status", status)
