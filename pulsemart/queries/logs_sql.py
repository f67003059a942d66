"""DuckDB reference SQL for the ``logs`` queries."""

from pulsemart.queries.shared_sql import LOG_CTES

_FEED_EVENT_COLUMNS = "user_id, time, action, gender, age, os, source"
_MESSAGE_EVENT_COLUMNS = "user_id, receiver_id, time, gender, age, os, source"

FEED_LOG = f"""
WITH {LOG_CTES} SELECT {_FEED_EVENT_COLUMNS}, loaded_at, event_date FROM all_rows WHERE service = 'feed'
"""

MESSAGE_LOG = f"""
WITH {LOG_CTES} SELECT {_MESSAGE_EVENT_COLUMNS}, loaded_at, event_date FROM all_rows WHERE service = 'messenger'
"""

INVENTORY = f"""
WITH {LOG_CTES}
SELECT service, event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time, max(loaded_at) AS last_loaded_at
FROM all_rows GROUP BY ALL
"""

DEDUPLICATED_FEED = f"""
WITH {LOG_CTES}
SELECT {_FEED_EVENT_COLUMNS}, min(loaded_at) AS loaded_at, count(*) AS copies
FROM all_rows WHERE service = 'feed' GROUP BY ALL
"""

AUDIT = f"""
WITH {LOG_CTES}
SELECT service, loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL OR user_id = 0) AS bad_user,
       count(*) FILTER (time IS NULL) AS null_time,
       count(*) FILTER (service = 'feed' AND (action IS NULL OR action NOT IN ('view', 'like')))
           AS bad_action,
       count(*) FILTER (service = 'messenger' AND (receiver_id IS NULL OR receiver_id = 0))
           AS bad_receiver,
       count(*) FILTER (gender IS NULL OR gender NOT IN (0, 1)) AS bad_gender,
       count(*) FILTER (age IS NULL OR age NOT BETWEEN 1 AND 100) AS bad_age,
       count(*) FILTER (os IS NULL OR os = '') AS missing_os,
       count(*) FILTER (source IS NULL OR source NOT IN ('ads', 'organic')) AS bad_source,
       count(*) - count(DISTINCT ({_FEED_EVENT_COLUMNS}, receiver_id, loaded_at)) AS repeats
FROM all_rows GROUP BY ALL
"""

LATENESS = f"""
WITH {LOG_CTES}
SELECT service, event_date, count(*) AS events,
       count(*) FILTER (loaded_at > part_time + INTERVAL 15 MINUTE) AS missed_poll,
       count(*) FILTER (loaded_at > event_date + INTERVAL 35 HOUR) AS missed_report,
       quantile_cont(delay, 0.5) AS delay_p50, quantile_cont(delay, 0.99) AS delay_p99,
       max(delay) AS delay_max
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(time)) / 1e6 AS delay FROM all_rows)
WHERE time IS NOT NULL GROUP BY ALL
"""


def _is_invalid_number(expr: str, sql_type: str) -> str:
    return f"""({expr} IS NOT NULL AND (NOT regexp_full_match({expr}, '-?[0-9]+')
                                        OR try_cast({expr} AS {sql_type}) IS NULL))"""


VALIDATED_LINES = rf"""
split AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS f FROM export_lines
),
named AS (
    SELECT *, f[1] AS user_text, CASE WHEN service = 'messenger' THEN f[2] END AS receiver_text,
           CASE WHEN service = 'feed' THEN f[2] ELSE f[3] END AS time_text
    FROM split
),
checked AS (
    SELECT line_id, file_name, line, service,
           try_cast(user_text AS BIGINT) AS user_id,
           try_cast(receiver_text AS BIGINT) AS receiver_id,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS time,
           CASE WHEN service = 'feed' THEN f[3] END AS action,
           try_cast(f[4] AS INT) AS gender, try_cast(f[5] AS INT) AS age,
           f[6] AS os, f[7] AS source,
           CASE
               WHEN service NOT IN ('feed', 'messenger') OR line IS NULL OR len(f) <> 7
                   THEN 'bad_shape'
               WHEN {_is_invalid_number("user_text", "BIGINT")} OR {_is_invalid_number("receiver_text", "BIGINT")}
                    OR {_is_invalid_number("f[4]", "INT")} OR {_is_invalid_number("f[5]", "INT")}
                   THEN 'bad_number'
               WHEN time_text IS DISTINCT FROM strftime(time, '%Y-%m-%d %H:%M:%S')
                    OR len(time_text) <> 19 OR year(time) < 1
                   THEN 'bad_time'
           END AS reason
    FROM named
)
"""

INVALID_LINES = f"""
WITH {VALIDATED_LINES} SELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL
"""

EVENTS_MISSING_FROM_FEED = f"""
WITH {LOG_CTES}, {VALIDATED_LINES}
SELECT {_FEED_EVENT_COLUMNS} FROM checked WHERE service = 'feed' AND reason IS NULL
EXCEPT
SELECT {_FEED_EVENT_COLUMNS} FROM all_rows WHERE service = 'feed'
"""
