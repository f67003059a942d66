"""DuckDB reference SQL for the ``monitoring`` queries."""

from pulsemart.queries.shared_sql import LIKES, LOG_CTES, VIEWS, ratio

METRIC_AGGREGATES = f"""
count(DISTINCT user_id) FILTER (service = 'feed') AS users_action, {VIEWS} AS views,
{LIKES} AS likes, {ratio(LIKES, VIEWS, 2)} AS ctr,
count(DISTINCT user_id) FILTER (service = 'messenger') AS users_mess,
count(*) FILTER (service = 'messenger') AS messages
"""

EVALUATION_COLUMNS = (
    "metric, part_time, value, round(low, 6) AS low, round(up, 6) AS up, is_alert"
)

_BAND_SETTINGS = """
SELECT metric, a::DOUBLE AS a, n
FROM (VALUES ('users_action', 4, 5), ('views', 3.8, 5), ('likes', 3.8, 5), ('ctr', 6.5, 3),
             ('users_mess', 4, 4), ('messages', 3.8, 5)) settings (metric, a, n)
"""


def bucket_metrics_sql(table: str, group_by: str = "") -> str:
    """Build SQL for the six metrics per bucket where ``table`` has events from both services.

    If non-empty, ``group_by`` must end with a comma.
    """
    return f"""
    SELECT {group_by} part_time, {METRIC_AGGREGATES} FROM {table}
    GROUP BY {group_by} part_time HAVING count(DISTINCT service) = 2
    """


def evaluate_bands_sql(
    buckets_sql: str,
    partition_by: str = "",
    settings_sql: str = _BAND_SETTINGS,
    ahead: str = "0",
) -> str:
    """Build SQL for each metric's quartiles, band, previous value and alert flag per bucket."""
    return f"""
    WITH series AS (
        SELECT *,
               unnest(['users_action', 'views', 'likes', 'ctr', 'users_mess', 'messages'])
                   AS metric,
               unnest([users_action, views, likes, ctr, users_mess, messages]) AS value
        FROM ({buckets_sql})
    ),
    quartiles AS (
        SELECT *,
               CASE WHEN count(value) OVER past = n
                    THEN quantile_cont(value, 0.25) OVER past END AS q25,
               CASE WHEN count(value) OVER past = n
                    THEN quantile_cont(value, 0.75) OVER past END AS q75
        FROM series JOIN ({settings_sql}) USING (metric)
        WINDOW past AS (PARTITION BY {partition_by} metric ORDER BY part_time
                        ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
    ),
    banded AS (
        SELECT *, avg(q25 - a * (q75 - q25)) OVER near AS low,
               avg(q75 + a * (q75 - q25)) OVER near AS up,
               lag(value) OVER line AS previous, lag(part_time) OVER line AS previous_time
        FROM quartiles
        WINDOW line AS (PARTITION BY {partition_by} metric ORDER BY part_time),
               near AS (PARTITION BY {partition_by} metric ORDER BY part_time
                        ROWS BETWEEN n // 2 PRECEDING AND {ahead} FOLLOWING)
    )
    SELECT *, coalesce(value < low - 1e-9 OR value > up + 1e-9, false)::INT AS is_alert,
           abs(1 - {ratio("value", "previous")}) AS deviation
    FROM banded
    """


def _format_two_decimals(expr: str) -> str:
    return f"coalesce(printf('%.2f', round_even(({expr}) * 100, 0) / 100), 'n/a')"


_BUCKETS = bucket_metrics_sql("counted")

FEED_METRICS = f"""
WITH {LOG_CTES}
SELECT * EXCLUDE (users_mess, messages) FROM (SELECT part_time, {METRIC_AGGREGATES} FROM feed GROUP BY 1)
"""

MESSAGE_METRICS = f"""
WITH {LOG_CTES}
SELECT part_time, count(DISTINCT user_id) AS users_mess, count(*) AS messages FROM sent GROUP BY 1
"""

APP_METRICS = f"""
WITH {LOG_CTES}
SELECT part_time, part_time::DATE AS date, strftime(part_time, '%H:%M') AS hm, * EXCLUDE (part_time)
FROM ({_BUCKETS}) ORDER BY part_time
"""

CHART_BANDS = f"""
WITH {LOG_CTES}
SELECT metric, part_time, value, round(q25, 6) AS q25, round(q75, 6) AS q75,
       round(q75 - q25, 6) AS iqr, round(low, 6) AS low, round(up, 6) AS up
FROM ({evaluate_bands_sql(_BUCKETS, ahead="(n - 1) // 2")})
"""

EVALUATIONS = (
    f"WITH {LOG_CTES} SELECT {EVALUATION_COLUMNS} FROM ({evaluate_bands_sql(_BUCKETS)})"
)

ALERT_CHARTS = f"""
WITH {LOG_CTES},
buckets AS ({_BUCKETS}),
shown AS (
    SELECT newest.part_time AS alert_time, earlier.* FROM buckets newest JOIN buckets earlier
    ON earlier.part_time
        BETWEEN (newest.part_time + INTERVAL 15 MINUTE)::DATE - 1 AND newest.part_time
)
SELECT metric, alert_time, part_time, value, round(low, 6) AS low, round(up, 6) AS up,
       replace(metric, 'ctr', 'CTR') AS title, 'time' AS x_label, title AS y_label
FROM ({evaluate_bands_sql("SELECT * FROM shown", "alert_time,", ahead="(n - 1) // 2")})
QUALIFY bool_or(is_alert = 1 AND part_time = alert_time) OVER (PARTITION BY metric, alert_time)
"""

POLL_EVALUATIONS = f"""
WITH {LOG_CTES},
in_view AS (
    SELECT * FROM counted
    WHERE time >= TIMESTAMP '2024-01-08 00:00:00' AND time < TIMESTAMP '2024-01-09 16:45:00'
)
SELECT {EVALUATION_COLUMNS}, deviation FROM ({evaluate_bands_sql(bucket_metrics_sql("in_view"))})
QUALIFY part_time = max(part_time) OVER ()
"""

GAP_FILLED_POLL_EVALUATIONS = f"""
WITH {LOG_CTES},
line (part_time) AS (
    FROM range(TIMESTAMP '2024-01-08 00:00:00', TIMESTAMP '2024-01-09 16:45:00', INTERVAL 15 MINUTE)
),
filled AS (SELECT part_time, {METRIC_AGGREGATES} FROM line LEFT JOIN counted USING (part_time) GROUP BY 1)
SELECT {EVALUATION_COLUMNS}, deviation FROM ({evaluate_bands_sql("SELECT * FROM filled")})
WHERE part_time = TIMESTAMP '2024-01-09 16:30:00'
"""

GAP_FILLED_EVALUATIONS = f"""
WITH {LOG_CTES},
line AS (
    SELECT unnest(generate_series(min(part_time), max(part_time), INTERVAL 15 MINUTE)) AS part_time
    FROM counted
),
filled AS (SELECT part_time, {METRIC_AGGREGATES} FROM line LEFT JOIN counted USING (part_time) GROUP BY 1)
SELECT {EVALUATION_COLUMNS} FROM ({evaluate_bands_sql("SELECT * FROM filled")})
"""

SEASONAL_EVALUATIONS = f"""
WITH {LOG_CTES}, timed AS (SELECT *, part_time::TIME AS time_of_day FROM ({_BUCKETS}))
SELECT {EVALUATION_COLUMNS} FROM ({evaluate_bands_sql("SELECT * FROM timed", "time_of_day,")})
"""

SEGMENT_ALERTS = f"""
WITH {LOG_CTES}
SELECT os, source, metric, part_time, value, round(low, 6) AS low, round(up, 6) AS up
FROM ({evaluate_bands_sql(bucket_metrics_sql("counted", "os, source,"), "os, source,")})
WHERE is_alert = 1 AND os IS NOT NULL AND source IS NOT NULL
"""

USER_ACTIVITY_SPIKES = f"""
WITH {LOG_CTES},
points AS (
    SELECT user_id,
           CASE WHEN service = 'messenger' THEN 'messages' ELSE action || 's' END AS metric,
           event_date, count(*) AS value
    FROM counted WHERE service = 'messenger' OR action IN ('view', 'like') GROUP BY ALL
),
quartiles AS (
    SELECT *, count(*) OVER past AS known, quantile_cont(value::DOUBLE, 0.25) OVER past AS q25,
           quantile_cont(value::DOUBLE, 0.75) OVER past AS q75
    FROM points
    WINDOW past AS (PARTITION BY user_id, metric ORDER BY event_date
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
banded AS (
    SELECT *, avg(CASE WHEN known = 5 THEN q75 + 3.8 * (q75 - q25) END) OVER (
        PARTITION BY user_id, metric ORDER BY event_date ROWS 2 PRECEDING) AS fence
    FROM quartiles
)
SELECT user_id, metric, event_date, value, round(fence, 6) AS up
FROM banded WHERE value > fence + 1e-9
"""

OUTAGES = f"""
WITH {LOG_CTES},
alive AS (
    SELECT DISTINCT unnest([service, 'app']) AS service, part_time FROM all_rows
    WHERE time IS NOT NULL
),
line AS (
    SELECT unnest(generate_series(min(part_time), max(part_time), INTERVAL 15 MINUTE)) AS part_time
    FROM alive
),
silent AS (
    SELECT *, part_time - INTERVAL 15 MINUTE
              * row_number() OVER (PARTITION BY service ORDER BY part_time) AS run
    FROM (SELECT unnest(['feed', 'messenger', 'app']) AS service, part_time FROM line)
    ANTI JOIN alive USING (service, part_time)
)
SELECT service, min(part_time) AS start_time, max(part_time) + INTERVAL 15 MINUTE AS end_time,
       count(*) AS buckets
FROM silent GROUP BY service, run
"""

UNSENT_ALERTS = f"""
WITH {LOG_CTES}
SELECT metric, part_time, value,
       'Метрика ' || replace(metric, 'ctr', 'CTR') || ':' || chr(10)
       || 'текущее значение - ' || {_format_two_decimals("value")} || chr(10)
       || 'отклонение от предыдущего значения - ' || {_format_two_decimals("100 * deviation")} || '%'
       || chr(10) || 'https://bi.example/alerts' AS message
FROM ({evaluate_bands_sql(_BUCKETS)}) v
WHERE is_alert = 1 AND NOT EXISTS (
    SELECT 1 FROM sent_notices r
    WHERE r.kind = 'alert' AND r.metric = v.metric AND r.period_start::TIMESTAMP = v.part_time)
"""

INCIDENTS = f"""
WITH {LOG_CTES},
alerts AS (
    SELECT metric, part_time,
           part_time - INTERVAL 15 MINUTE * dense_rank() OVER (ORDER BY part_time) AS run
    FROM ({evaluate_bands_sql(_BUCKETS)}) WHERE is_alert = 1
)
SELECT min(part_time) AS first_bucket, max(part_time) AS last_bucket,
       count(DISTINCT part_time) AS buckets, count(*) AS alerts,
       string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics
FROM alerts GROUP BY run
"""

SEGMENT_DRILLDOWN = f"""
WITH {LOG_CTES},
alerts AS (
    SELECT metric, part_time, unnest([part_time, previous_time]) AS bucket
    FROM ({evaluate_bands_sql(_BUCKETS)}) WHERE is_alert = 1
)
SELECT metric, a.part_time, os, source, count(*) FILTER (bucket = a.part_time) AS value,
       count(*) FILTER (bucket < a.part_time) AS previous_value, value - previous_value AS delta
FROM alerts a JOIN counted c ON c.part_time = bucket
WHERE metric = CASE WHEN service = 'messenger' THEN 'messages' WHEN action = 'view' THEN 'views'
                    WHEN action = 'like' THEN 'likes' END
GROUP BY metric, a.part_time, os, source
"""

POLL_REPLAY = f"""
WITH {LOG_CTES},
polls AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(loaded_at)), max(loaded_at),
                                  INTERVAL 15 MINUTE)) AS poll_time
    FROM all_rows
),
seen AS (
    SELECT poll_time, part_time, service, user_id, action
    FROM (SELECT poll_time, unnest([poll_time::DATE - 1, poll_time::DATE]) AS event_date FROM polls)
    JOIN counted USING (event_date) WHERE loaded_at <= poll_time AND time < poll_time
)
SELECT poll_time, metric, part_time, value, is_alert
FROM ({evaluate_bands_sql(bucket_metrics_sql("seen", "poll_time,"), "poll_time,")})
QUALIFY part_time = max(part_time) OVER (PARTITION BY poll_time)
"""

LIVE_VS_FINAL_ALERTS = f"""
WITH raised AS (SELECT metric, part_time, max(is_alert) AS live FROM ({POLL_REPLAY}) GROUP BY ALL)
SELECT metric, count(*) AS buckets, count(*) FILTER (live = 1 AND is_alert = 1) AS confirmed,
       count(*) FILTER (live = 1 AND is_alert = 0) AS false_alarms,
       count(*) FILTER (live IS DISTINCT FROM 1 AND is_alert = 1) AS missed
FROM ({EVALUATIONS}) LEFT JOIN raised USING (metric, part_time) GROUP BY ALL
"""

SETTINGS_SWEEP = f"""
WITH {LOG_CTES},
sensible AS (
    SELECT * FROM band_candidates SEMI JOIN ({_BAND_SETTINGS}) USING (metric)
    WHERE isfinite(a) AND a >= 0 AND n >= 1
),
outcomes AS (
    SELECT candidate_id, count(value + low) AS judged, sum(is_alert)::BIGINT AS alerts
    FROM ({evaluate_bands_sql(_BUCKETS, "candidate_id,", "SELECT * FROM sensible")}) GROUP BY ALL
)
SELECT sensible.*, coalesce(o.judged, 0) AS judged, coalesce(o.alerts, 0) AS alerts,
       {ratio("o.alerts", "o.judged")} AS alert_rate
FROM sensible LEFT JOIN outcomes o USING (candidate_id)
"""

FITTED_WIDTHS = f"""
WITH {LOG_CTES},
grid AS (SELECT metric, unnest(generate_series(1, 200)) / 10 AS a, n FROM ({_BAND_SETTINGS})),
points AS (
    SELECT metric, a, is_alert, part_time < TIMESTAMP '2024-01-02' AS trains
    FROM ({evaluate_bands_sql(_BUCKETS, "a,", "SELECT * FROM grid")}) WHERE value + low IS NOT NULL
),
trials AS (
    SELECT metric, a, n, count(*) FILTER (trains) AS train_judged,
           count(*) FILTER (trains AND is_alert = 1) AS train_alerts,
           count(*) FILTER (NOT trains) AS test_judged,
           count(*) FILTER (NOT trains AND is_alert = 1) AS test_alerts
    FROM grid LEFT JOIN points USING (metric, a) GROUP BY ALL
)
SELECT * FROM trials WHERE train_alerts * 100 <= train_judged OR a = 20
QUALIFY a = min(a) OVER (PARTITION BY metric)
"""
