"""Chart data in a common long format that dashboards can render without chart-specific logic.

A chart table has the columns ``report``, ``chart``, ``series``, ``x`` (a timestamp) and ``y``.
Charts attached to a notice are enriched by ``with_chart_metadata`` and referenced by ``chart_key``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from pulsemart.functions import text
from pulsemart.functions.clock import day_start, hour_minute, utc_date
from pulsemart.schemas import ALERT, APP_REPORT, FEED_REPORT

# Map each chart name to the columns it plots.
FEED_CHARTS = {"dau": ["dau"], "views_and_likes": ["views", "likes"], "ctr": ["ctr"]}
OVERVIEW_CHARTS = {
    "dau_by_service": ["feed_dau", "message_dau"],
    "shared_audience": ["both_dau"],
    "views_and_likes": ["views", "likes"],
    "ctr": ["ctr"],
    "events_per_user": ["events_per_user"],
    "messages_per_user": ["messages_per_user"],
    "receivers_per_user": ["receivers_per_user"],
}
OS_CHARTS = {"event_share_by_os": "events_pct", "dau_by_os": "dau", "ctr_by_os": "ctr"}


def _line(chart: Column, series: Column, y_col: str) -> Column:
    y_value = col(y_col).cast("double")
    return struct(chart.alias("chart"), series.alias("series"), y_value.alias("y"))


def _explode_points(
    df: DataFrame, report: str, x: Column, series_structs: Sequence[Column]
) -> DataFrame:
    period_cols = {"period_start"} & {*df.columns}
    points = df.select(*period_cols, x.alias("x"), inline(array(*series_structs)))
    return points.select(
        *period_cols, lit(report).alias("report"), "chart", "series", "x", "y"
    )


def _daily_points(
    daily_metrics: DataFrame, report: str, charts: Mapping[str, Sequence[str]]
) -> DataFrame:
    series_structs = [
        _line(lit(chart), lit(column), column)
        for chart, columns in charts.items()
        for column in columns
    ]
    return _explode_points(
        daily_metrics, report, day_start("event_date"), series_structs
    )


def feed_report_charts(kpi: DataFrame) -> DataFrame:
    """Build the feed report's three charts from a week of ``feed_kpi``."""
    return _daily_points(kpi, FEED_REPORT, FEED_CHARTS)


def app_report_charts(overview: DataFrame, os_metrics: DataFrame) -> DataFrame:
    """Build the app report's seven overview charts and three charts with one series per os."""
    os_series = [
        _line(lit(chart), col("os"), column) for chart, column in OS_CHARTS.items()
    ]
    return _daily_points(overview, APP_REPORT, OVERVIEW_CHARTS).unionByName(
        _explode_points(os_metrics, APP_REPORT, day_start("event_date"), os_series)
    )


def retention_heatmaps(rates: DataFrame) -> DataFrame:
    """Build a ``retention_rates`` heatmap per service and source, with one series per cohort."""
    chart = concat_ws("_", lit("retention"), "service", "source")
    cells = [_line(chart, col("start_date").cast("string"), "rate")]
    return _explode_points(rates, APP_REPORT, day_start("event_date"), cells)


def alert_charts(bands: DataFrame) -> DataFrame:
    """Build a chart per metric from ``chart_bands``, with its value and lower and upper bounds."""
    series_structs = [
        _line(col("metric"), lit(column), column) for column in ("value", "low", "up")
    ]
    return _explode_points(bands, ALERT, col("part_time"), series_structs)


def chart_key(kind: str, chart: Column) -> Column:
    """Build a chart's key from the notice ``kind``, the row's ``period_start`` and its name."""
    day = utc_date("period_start").cast("string")
    return concat_ws("/", lit(kind), day, hour_minute("period_start"), chart)


def with_chart_metadata(points: DataFrame, kind: str) -> DataFrame:
    """Add the chart key, position, title, axis labels and legend. Requires ``period_start``."""
    chart, series = col("chart"), col("series")
    if kind == ALERT:
        position, x_label = lit(0), "time"
        title = y_label = text.metric_title(chart)
    else:
        captions = text.FEED_CAPTIONS if kind == FEED_REPORT else text.APP_CAPTIONS
        position, x_label = (array_position(lit([*captions]), chart) - 1).cast(
            "int"
        ), "date"
        title, y_label = (
            lit([*labels])[position] for labels in zip(*captions.values(), strict=True)
        )
    legend_map = map_from_arrays(lit([*text.LEGEND]), lit([*text.LEGEND.values()]))
    return points.withColumns(
        {
            "chart_key": chart_key(kind, chart),
            "position": position,
            "title": title,
            "x_label": lit(x_label),
            "y_label": y_label,
            "legend": coalesce(legend_map[series], series),
        }
    )


def with_charts(notice: DataFrame, stored_charts: DataFrame, path: str) -> DataFrame:
    """Add the chart table ``path`` and its chart keys, in delivery order, to a report notice."""
    ordered_keys = sort_array(collect_set(struct("position", "chart_key")))["chart_key"]
    return notice.withColumns(
        {"chart_table": lit(path), "charts": stored_charts.agg(ordered_keys).scalar()}
    )
