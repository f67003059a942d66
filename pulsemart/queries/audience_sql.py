"""DuckDB reference SQL for the ``audience`` queries, including exact baselines for estimates."""

from pulsemart.queries.shared_sql import LIKES, LOG_CTES, VIEWS

DAU_BY_SERVICE = f"""
WITH {LOG_CTES},
users AS (
    SELECT event_date, user_id, bool_or(service = 'feed') AS reads,
           bool_or(service = 'messenger') AS writes
    FROM counted GROUP BY ALL
)
SELECT event_date, count(*) FILTER (reads) AS feed_dau, count(*) FILTER (writes) AS message_dau,
       count(*) FILTER (reads AND NOT writes) AS feed_only,
       count(*) FILTER (writes AND NOT reads) AS messenger_only,
       count(*) FILTER (reads AND writes) AS both_services, count(*) AS app_dau
FROM users GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {LOG_CTES},
visits AS (SELECT DISTINCT unnest([service, 'app']) AS service, event_date, user_id FROM counted)
SELECT d.service, d.event_date,
       count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS dau,
       count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT service, event_date FROM visits) d
JOIN visits v ON v.service = d.service AND v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.service, d.event_date
"""

TOP_USERS = f"""
WITH {LOG_CTES},
users AS (SELECT service, event_date, user_id, count(*) AS events FROM counted GROUP BY ALL)
SELECT service, event_date,
       (row_number() OVER (PARTITION BY service, event_date ORDER BY events DESC, user_id))::INT
           AS place,
       user_id, events, events / sum(events) OVER (PARTITION BY service, event_date) AS share
FROM users QUALIFY place <= 10
"""

SHARED_AUDIENCE = f"""
WITH {LOG_CTES},
contacts AS (
    SELECT DISTINCT f.event_date, f.user_id, s.receiver_id
    FROM (SELECT DISTINCT event_date, user_id FROM feed) f
    JOIN sent s ON s.user_id = f.user_id AND s.event_date BETWEEN f.event_date - 6 AND f.event_date
)
SELECT * FROM (
    SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
           count(*) AS events
    FROM feed SEMI JOIN contacts USING (event_date, user_id) GROUP BY ALL)
JOIN (SELECT event_date, count(DISTINCT receiver_id) AS receivers FROM contacts GROUP BY ALL)
USING (event_date)
"""

WEEKLY_FLOW = f"""
WITH {LOG_CTES},
active AS (
    SELECT DISTINCT service, user_id, date_trunc('week', event_date)::DATE AS week FROM counted
),
weeks AS (
    SELECT service,
           unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM active GROUP BY service
),
standing AS (
    SELECT service, week_start, user_id, bool_or(week = week_start) AS now,
           bool_or(week = week_start - 7) AS last_week, bool_or(week < week_start) AS ever
    FROM weeks JOIN active USING (service) GROUP BY ALL
)
SELECT service, week_start, count(*) FILTER (now) AS active_users,
       count(*) FILTER (now AND NOT ever) AS new_users,
       count(*) FILTER (now AND last_week) AS retained_users,
       count(*) FILTER (now AND ever AND NOT last_week) AS returned_users,
       count(*) FILTER (last_week AND NOT now) AS gone_users
FROM standing GROUP BY ALL
"""

MESSENGER_ADOPTION = f"""
WITH {LOG_CTES},
gaps AS (
    SELECT start_date, first_message - start_date AS gap
    FROM (SELECT user_id, min(event_date) AS start_date FROM feed GROUP BY ALL)
    LEFT JOIN (SELECT user_id, min(event_date) AS first_message FROM sent GROUP BY ALL)
    USING (user_id)
)
SELECT start_date, count(*) AS users, count(*) FILTER (gap < 0) AS messenger_first,
       count(*) FILTER (gap >= 0) AS adopters,
       count(*) FILTER (gap BETWEEN 0 AND 6) AS first_week_adopters,
       quantile_cont(gap::DOUBLE, 0.5) FILTER (gap >= 0) AS median_days
FROM gaps GROUP BY ALL
"""

PROFILE_HISTORY = f"""
WITH {LOG_CTES},
moments AS (
    SELECT user_id, time, gender, age, os, source FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY user_id, time ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST,
                                            os DESC NULLS LAST, source DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM moments
    QUALIFY lag((gender, age, os, source)) OVER (PARTITION BY user_id ORDER BY time)
            IS DISTINCT FROM (gender, age, os, source)
)
SELECT user_id, time AS valid_from,
       lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to, gender, age, os, source
FROM changes
"""

USER_TOTALS = f"""
WITH {LOG_CTES}
SELECT user_id, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (service = 'messenger') AS messages,
       count(DISTINCT event_date)::INT AS active_days
FROM counted GROUP BY ALL
"""

EXACT_BUCKET_USERS = f"""
WITH {LOG_CTES}
SELECT service, part_time, count(*) AS events, count(DISTINCT user_id) AS users
FROM counted GROUP BY ALL
"""

EXACT_DAY_OVERLAP = f"""
WITH {LOG_CTES}, days AS (SELECT event_date, list(DISTINCT user_id) AS users FROM feed GROUP BY ALL)
SELECT a.event_date AS first_date, b.event_date AS second_date, len(a.users) AS first_users,
       len(list_intersect(a.users, b.users)) AS shared_users,
       list_unique(a.users || b.users) AS users_on_either
FROM days a JOIN days b ON a.event_date < b.event_date
"""

EVENTS_PER_USER = f"""
WITH {LOG_CTES}
SELECT service, event_date, list(events) AS events
FROM (SELECT service, event_date, user_id, count(*) AS events FROM counted GROUP BY ALL)
GROUP BY ALL
"""

SESSIONS = f"""
WITH {LOG_CTES},
paused AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE
        AS opens
    FROM counted
),
visits AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM paused
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (service = 'feed') AS feed_events, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (service = 'messenger') AS messages,
       first(service ORDER BY time, service) AS first_service
FROM visits GROUP BY user_id, visit
"""
