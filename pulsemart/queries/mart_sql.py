"""DuckDB reference SQL for the ``mart`` queries."""

from pulsemart.queries.shared_sql import IS_YESTERDAY, LIKES, LOG_CTES, VIEWS, age_group

_MEASURES = (
    "views likes messages_received messages_sent users_received users_sent".split()
)


def _sums(sql_type: str) -> str:
    return ", ".join(
        f"coalesce(sum({name}), 0)::{sql_type} AS {name}" for name in _MEASURES
    )


def _aggregate_by_dimension(activity_sql: str) -> str:
    return f"""
    WITH activity AS ({activity_sql})
    SELECT event_date, 'gender' AS dimension,
           CASE gender WHEN 1 THEN 'male' WHEN 0 THEN 'female'
                ELSE coalesce(gender::VARCHAR, 'unknown') END AS dimension_value,
           {_sums("DOUBLE")}
    FROM activity GROUP BY ALL
    UNION ALL
    SELECT event_date, 'os', coalesce(os, 'unknown'), {_sums("DOUBLE")}
    FROM activity GROUP BY ALL
    UNION ALL
    SELECT event_date, 'age', age_group, {_sums("DOUBLE")}
    FROM (SELECT DISTINCT event_date,
                 unnest(['До 18', '18-25', '25-35', '35-45', '45-55', '55+']) AS age_group
          FROM activity)
    LEFT JOIN activity USING (event_date, age_group) GROUP BY ALL
    """


USER_FEED_YESTERDAY = f"""
WITH {LOG_CTES}
SELECT event_date, user_id, os, gender, age, {VIEWS} AS views, {LIKES} AS likes
FROM feed WHERE {IS_YESTERDAY} GROUP BY ALL
"""

USER_ACTIVITY = f"""
WITH {LOG_CTES},
own AS (SELECT * FROM feed UNION ALL SELECT * FROM delivered),
closing AS (
    SELECT user_id, event_date, gender, age, os FROM own
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_date
        ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST) = 1
),
incoming AS (
    SELECT event_date, receiver_id, count(*) AS messages_received,
           count(DISTINCT user_id) AS users_received
    FROM delivered GROUP BY ALL
),
parts AS (
    SELECT event_date, user_id, gender, age, os, {VIEWS} AS views, {LIKES} AS likes,
           count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM own GROUP BY ALL
    UNION ALL BY NAME
    SELECT i.event_date, i.receiver_id AS user_id, gender, age, os,
           messages_received, users_received
    FROM incoming i
    ASOF LEFT JOIN closing c ON i.receiver_id = c.user_id AND i.event_date >= c.event_date
)
SELECT event_date, user_id, gender, age, os, {age_group("age")} AS age_group, {_sums("BIGINT")}
FROM parts GROUP BY ALL
"""

LEGACY_USER_MESSAGES = f"""
WITH {LOG_CTES},
day AS (SELECT * FROM delivered WHERE {IS_YESTERDAY}),
outgoing AS (
    SELECT user_id, count(DISTINCT (receiver_id, gender, age, os)) AS contacts,
           count(DISTINCT receiver_id) AS people
    FROM day GROUP BY ALL
),
incoming AS (
    SELECT receiver_id, count(DISTINCT (user_id, gender, age, os)) AS contacts,
           count(DISTINCT user_id) AS people
    FROM day GROUP BY ALL
)
SELECT DISTINCT event_date, d.user_id, gender, age, os,
       o.contacts AS messages_received, coalesce(i.contacts, 0) AS messages_sent,
       o.people AS users_received, coalesce(i.people, 0) AS users_sent
FROM day d JOIN outgoing o USING (user_id) LEFT JOIN incoming i ON i.receiver_id = d.user_id
WHERE d.user_id <> 0
"""

LEGACY_USER_ACTIVITY = f"""
WITH parts AS (
    SELECT * REPLACE (
        coalesce(gender, 0) AS gender, coalesce(age, 0) AS age, coalesce(os, '0') AS os)
    FROM (({USER_FEED_YESTERDAY}) UNION ALL BY NAME ({LEGACY_USER_MESSAGES}))
)
SELECT event_date, user_id, gender, age, os, {age_group("age")} AS age_group, {_sums("BIGINT")}
FROM parts GROUP BY ALL
"""

MART_ALL_DAYS = _aggregate_by_dimension(USER_ACTIVITY)
MART_YESTERDAY = f"SELECT * FROM ({MART_ALL_DAYS}) WHERE {IS_YESTERDAY}"
MART_LAST_TWO_DAYS = f"""
SELECT * FROM ({MART_ALL_DAYS}) WHERE event_date IN (DATE '2024-01-07', DATE '2024-01-08')
"""
GENDER_SLICE = f"SELECT * FROM ({MART_YESTERDAY}) WHERE dimension = 'gender'"
AGE_SLICE = f"SELECT * FROM ({MART_YESTERDAY}) WHERE dimension = 'age'"
OS_SLICE = f"SELECT * FROM ({MART_YESTERDAY}) WHERE dimension = 'os'"

LEGACY_MART = _aggregate_by_dimension(LEGACY_USER_ACTIVITY)
LEGACY_GENDER_SLICE = f"SELECT * FROM ({LEGACY_MART}) WHERE dimension = 'gender'"
LEGACY_AGE_SLICE = f"SELECT * FROM ({LEGACY_MART}) WHERE dimension = 'age'"
LEGACY_OS_SLICE = f"SELECT * FROM ({LEGACY_MART}) WHERE dimension = 'os'"

REFRESHED_MART = f"""
WITH {LOG_CTES},
late_days AS (
    SELECT DISTINCT event_date FROM (SELECT * FROM feed UNION ALL SELECT * FROM delivered)
    WHERE loaded_at >= TIMESTAMP '2024-01-09'
)
SELECT * FROM mart_history ANTI JOIN late_days USING (event_date)
UNION ALL
SELECT * FROM ({MART_ALL_DAYS}) SEMI JOIN late_days USING (event_date)
"""

DEDUPLICATED_MART = """
SELECT *, count(*) OVER (PARTITION BY event_date, dimension, dimension_value) AS copies
FROM mart_history
QUALIFY row_number() OVER (
    PARTITION BY event_date, dimension, dimension_value
    ORDER BY views DESC, likes DESC, messages_received DESC, messages_sent DESC,
             users_received DESC, users_sent DESC) = 1
"""

RECONCILIATION = f"""
WITH compared AS (
    SELECT event_date, count(l.views) AS slices, count(*) - count(copies) AS missing_slices,
           count(*) - count(l.views) AS extra_slices,
           count(*) FILTER ({" OR ".join(f"l.{m} <> s.{m}" for m in _MEASURES)}) AS wrong_slices,
           coalesce(max(copies), 0) AS loads
    FROM ({MART_ALL_DAYS}) l FULL JOIN ({DEDUPLICATED_MART}) s
        USING (event_date, dimension, dimension_value)
    GROUP BY ALL
)
SELECT *, CASE WHEN loads = 0 THEN 'missing'
               WHEN missing_slices > 0 THEN 'incomplete'
               WHEN extra_slices > 0 OR wrong_slices > 0 THEN 'stale'
               WHEN loads > 1 THEN 'repeated'
               ELSE 'sound' END AS status
FROM compared WHERE slices > 0
"""

FEED_CUBE = f"""
WITH {LOG_CTES}
SELECT event_date,
       coalesce(nullif(concat_ws(',',
           CASE WHEN grouping(gender) = 0 THEN 'gender' END,
           CASE WHEN grouping(age_group) = 0 THEN 'age_group' END,
           CASE WHEN grouping(os) = 0 THEN 'os' END,
           CASE WHEN grouping(source) = 0 THEN 'source' END), ''), 'total') AS sliced_by,
       gender, age_group, os, source,
       count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes
FROM (SELECT *, {age_group("age")} AS age_group FROM feed)
GROUP BY event_date, CUBE (gender, age_group, os, source)
"""
