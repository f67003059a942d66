"""DuckDB reference SQL for the ``live`` query results after all input has been processed."""

from pulsemart.queries.logs_sql import VALIDATED_LINES
from pulsemart.queries.monitoring_sql import (
    METRIC_AGGREGATES,
    EVALUATION_COLUMNS,
    evaluate_bands_sql,
    bucket_metrics_sql,
)
from pulsemart.queries.shared_sql import LOG_CTES

BUCKET_METRICS = f"WITH {LOG_CTES} SELECT part_time, {METRIC_AGGREGATES} FROM counted GROUP BY part_time"

CLOSED_BUCKETS = f"""
WITH {LOG_CTES},
on_time AS (
    SELECT * FROM counted
    WHERE loaded_at < part_time + INTERVAL 30 MINUTE
      AND part_time + INTERVAL 30 MINUTE <= (SELECT max(loaded_at) FROM all_rows)
)
{bucket_metrics_sql("on_time")}
"""

CLOSED_BUCKET_EVALUATIONS = (
    f"SELECT {EVALUATION_COLUMNS} FROM ({evaluate_bands_sql(CLOSED_BUCKETS)})"
)

EXACT_HOURLY_USERS = f"""
WITH {LOG_CTES}
SELECT service, hour_start, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, part_time - INTERVAL 15 MINUTE * unnest([0, 1, 2, 3]) AS hour_start FROM counted)
GROUP BY ALL
"""

FEED_COHORTS = f"""
WITH {LOG_CTES}
SELECT start_date, event_date, source, count(DISTINCT user_id) AS users
FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS start_date FROM feed) GROUP BY ALL
"""

CROSS_SERVICE_USERS = f"""
WITH {LOG_CTES}
SELECT event_date, user_id, max(first_loaded) AS known_at
FROM (SELECT event_date, user_id, service, min(loaded_at) AS first_loaded
      FROM counted WHERE loaded_at <= time + INTERVAL 48 HOUR GROUP BY ALL)
GROUP BY event_date, user_id HAVING count(*) = 2
"""

UNIQUE_MESSAGES = f"""
WITH {LOG_CTES}
SELECT DISTINCT user_id, receiver_id, time, gender, age, os, source
FROM all_rows WHERE service = 'messenger' AND loaded_at <= time + INTERVAL 48 HOUR
"""

DUMP_LINE_COUNTS = f"""
WITH {VALIDATED_LINES}
SELECT file_name, count(*) AS line_count, count(*) - count(reason) AS accepted,
       count(reason) AS rejected
FROM checked GROUP BY ALL
"""
