"""Evaluate each 15-minute bucket for alerts as soon as it closes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_seconds, unix_seconds

from pulsemart.functions.clock import shift_timestamp
from pulsemart.operators.alerts import alert_notices, lookback
from pulsemart.operators.bands import BANDS, Band, judge
from pulsemart.operators.metrics import unpivot_metrics
from pulsemart.periods import DAY
from pulsemart.plans.alerts import enqueue_with_charts
from pulsemart.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP, make_schema
from pulsemart.session import materialize
from pulsemart.sinks.outbox import Outbox
from pulsemart.sinks.table import Table
from pulsemart.streaming.runtime import LiveTable, start_foreach_batch

EVALUATIONS_SCHEMA = make_schema(
    metric=STRING,
    part_time=TIMESTAMP,
    value=DOUBLE,
    low=DOUBLE,
    up=DOUBLE,
    is_alert=INT,
    month=DATE,
)


def maintain_evaluations(
    buckets: DataFrame,
    output_dir: str,
    outbox: Outbox,
    link: str,
    every: str | None = None,
    bands: Mapping[str, Band] = BANDS,
) -> LiveTable:
    """Write buckets, their evaluations and charts under ``output_dir``, and enqueue each alert.

    ``buckets`` comes from ``aggregate_closed_buckets``. Band history is read back from the stored
    buckets, so it survives restarts. Every write skips existing records, so replays are idempotent.
    """
    spark = buckets.sparkSession
    buckets_table = Table(spark, f"{output_dir}/buckets", buckets.schema, ("month",))
    evaluations_table = Table(
        spark, f"{output_dir}/verdicts", EVALUATIONS_SCHEMA, ("month",)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_buckets = materialize(batch_df)
        min_epoch_seconds = new_buckets.agg(unix_seconds(F.min("part_time"))).first()[0]
        if min_epoch_seconds is None:
            return
        buckets_table.append_new(new_buckets, ["part_time"])
        batch_start = timestamp_seconds(lit(min_epoch_seconds))
        all_buckets = buckets_table.read()
        is_new = col("part_time") >= batch_start
        history = (
            all_buckets.where(~is_new).orderBy(desc("part_time")).limit(lookback(bands))
        )
        series = unpivot_metrics(history.unionByName(all_buckets.where(is_new)))
        evaluations = materialize(judge(series, bands).where(is_new))
        evaluations_table.append_new(evaluations, ["metric", "part_time"])
        alerts = alert_notices(evaluations, link)
        if not alerts.isEmpty():
            chart_df = all_buckets.where(
                col("part_time") >= shift_timestamp(batch_start, -2 * DAY)
            )
            enqueue_with_charts(
                alerts, unpivot_metrics(chart_df), output_dir, outbox, bands
            )

    return start_foreach_batch(
        buckets, evaluations_table, process_batch, every, mode="append"
    )
