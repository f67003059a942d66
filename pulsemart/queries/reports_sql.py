"""DuckDB reference SQL for the ``reports`` queries.

The legacy counts are computed by joining the two logs at the event level, which independently
validates the library's weighted sums.
"""

from pulsemart.queries.shared_sql import (
    IN_LAST_WEEK,
    IS_YESTERDAY,
    LIKES,
    LOG_CTES,
    VIEWS,
    ratio,
)

_DAILY_CTES = f"""
{LOG_CTES},
daily AS (
    SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes
    FROM feed GROUP BY ALL
)
"""

_SUMMARY = f"""
'Аналитическая сводка по ленте новостей за ' || event_date || ' : DAU - ' || dau
|| ', Просмотры - ' || views || ', Лайки - ' || likes
|| ', CTR -  ' || coalesce({ratio("likes", "views", 4)}::VARCHAR, 'n/a')
"""

FEED_KPI_ALL_DAYS = (
    f"WITH {_DAILY_CTES} SELECT *, {ratio('likes', 'views', 4)} AS ctr FROM daily"
)
FEED_KPI_YESTERDAY = f"{FEED_KPI_ALL_DAYS} WHERE {IS_YESTERDAY}"
PEAK_DAY = f"{FEED_KPI_ALL_DAYS} ORDER BY dau DESC, event_date LIMIT 1"

FEED_KPI_WEEK = f"""
WITH {_DAILY_CTES} SELECT *, {ratio("likes", "views")} AS ctr FROM daily WHERE {IN_LAST_WEEK}
"""

FEED_REPORT = f"""
SELECT *, CASE WHEN {IS_YESTERDAY} THEN {_SUMMARY} END AS summary FROM ({FEED_KPI_WEEK})
"""

FEED_SUMMARY = f"SELECT event_date, summary FROM ({FEED_REPORT}) WHERE {IS_YESTERDAY}"

MISSED_SUMMARIES = f"""
WITH {_DAILY_CTES}
SELECT event_date, {_SUMMARY} AS summary FROM daily
WHERE event_date < DATE '2024-01-09'
  AND event_date NOT IN (SELECT period_start::DATE FROM sent_notices WHERE kind = 'feed_report')
"""

KPI_TREND = f"""
WITH {_DAILY_CTES},
long AS (
    SELECT event_date, unnest(['dau', 'views', 'likes', 'ctr']) AS metric,
           unnest([dau, views, likes, {ratio("likes", "views")}]) AS value
    FROM daily
)
SELECT t.*, {ratio("t.value", "d.value")} - 1 AS day_change,
       {ratio("t.value", "w.value")} - 1 AS week_change
FROM long t
LEFT JOIN long d ON d.metric = t.metric AND d.event_date = t.event_date - 1
LEFT JOIN long w ON w.metric = t.metric AND w.event_date = t.event_date - 7
"""

CTR_CHANGE = f"""
WITH {_DAILY_CTES},
segments AS (
    SELECT event_date, os, source, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL
),
paired AS (
    SELECT coalesce(t.event_date, y.event_date + 1) AS event_date, coalesce(t.os, y.os) AS os,
           coalesce(t.source, y.source) AS source,
           coalesce(t.views, 0) AS views, coalesce(t.likes, 0) AS likes,
           coalesce(y.views, 0) AS previous_views, coalesce(y.likes, 0) AS previous_likes
    FROM segments t FULL JOIN segments y ON t.event_date = y.event_date + 1
        AND t.os IS NOT DISTINCT FROM y.os AND t.source IS NOT DISTINCT FROM y.source
)
SELECT p.*,
       coalesce(previous_views / y.views * ({ratio("p.likes", "p.views")}
                - {ratio("previous_likes", "previous_views")}), 0) AS rate_effect,
       p.likes / t.views - previous_likes / y.views - rate_effect
           - y.likes / y.views * (p.views / t.views - previous_views / y.views) AS mix_effect
FROM paired p JOIN daily t USING (event_date) JOIN daily y ON y.event_date = p.event_date - 1
WHERE t.views > 0 AND y.views > 0
"""

KPI_RESTATEMENT = f"""
WITH {_DAILY_CTES},
reported AS (
    SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes
    FROM feed WHERE loaded_at <= event_date + INTERVAL 35 HOUR GROUP BY ALL
)
SELECT d.*, coalesce(r.dau, 0) AS reported_dau, coalesce(r.views, 0) AS reported_views,
       coalesce(r.likes, 0) AS reported_likes,
       (d.dau <> reported_dau OR d.views <> reported_views OR d.likes <> reported_likes)::INT
           AS is_restated
FROM daily d LEFT JOIN reported r USING (event_date)
"""

TRIMMED_KPI = f"""
WITH RECURSIVE {LOG_CTES},
users AS (
    SELECT event_date, user_id, count(*) AS events, {VIEWS} AS views, {LIKES} AS likes
    FROM feed GROUP BY ALL
),
trims (event_date, rounds, ceiling, fence, removes) AS (
    SELECT DISTINCT event_date, -1, 'inf'::DOUBLE, 'inf'::DOUBLE, true FROM users
    UNION ALL
    SELECT event_date, rounds + 1, fence, q75 + 4 * (q75 - q25), busiest > q75 + 4 * (q75 - q25)
    FROM (SELECT event_date, rounds, fence, max(events) AS busiest,
                 quantile_cont(events, 0.25) AS q25, quantile_cont(events, 0.75) AS q75
          FROM trims JOIN users USING (event_date)
          WHERE removes AND events <= fence GROUP BY ALL)
),
totals AS (
    SELECT event_date, rounds, count(*) FILTER (events > ceiling) AS removed_users, fence,
           count(*) FILTER (events <= ceiling) AS dau,
           sum(views) FILTER (events <= ceiling)::BIGINT AS views,
           sum(likes) FILTER (events <= ceiling)::BIGINT AS likes
    FROM trims JOIN users USING (event_date) WHERE NOT removes GROUP BY ALL
)
SELECT *, {ratio("likes", "views")} AS ctr FROM totals
"""

_LAST_WEEK_CTES = f"""
{LOG_CTES},
f AS (SELECT * FROM all_rows WHERE service = 'feed' AND {IN_LAST_WEEK}),
m AS (SELECT * FROM all_rows WHERE service = 'messenger' AND {IN_LAST_WEEK})
"""

_SEGMENT_JOIN_CONDITION = """
plain.event_date = paired.event_date AND plain.os IS NOT DISTINCT FROM paired.os
AND plain.source IS NOT DISTINCT FROM paired.source
"""

_FEED_METRICS = f"""
event_date, os, source, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes
"""

_MESSAGE_METRICS = """
event_date, os, source, count(DISTINCT user_id) AS dau, count(DISTINCT receiver_id) AS receivers,
count(*) AS events
"""

_LEGACY_COLUMNS = """
paired.views AS legacy_views, paired.likes AS legacy_likes, paired.events AS legacy_events
"""

LEGACY_FEED_SEGMENTS = f"""
WITH {_LAST_WEEK_CTES}
SELECT {_FEED_METRICS}, count(*) AS events
FROM f LEFT JOIN (SELECT user_id FROM m) USING (user_id) GROUP BY ALL
"""

LEGACY_MESSAGE_SEGMENTS = f"""
WITH {_LAST_WEEK_CTES}
SELECT {_MESSAGE_METRICS} FROM m LEFT JOIN (SELECT user_id FROM f) USING (user_id) GROUP BY ALL
"""

LEGACY_BOTH_SEGMENTS = f"""
WITH {_LAST_WEEK_CTES}
SELECT {_FEED_METRICS}, count(DISTINCT user_id) AS senders,
       count(DISTINCT writes_to) AS receivers, count(*) AS events
FROM f JOIN (SELECT user_id, receiver_id AS writes_to FROM m) USING (user_id) GROUP BY ALL
"""

FEED_SEGMENTS = f"""
WITH {_LAST_WEEK_CTES}, plain AS (SELECT {_FEED_METRICS}, count(*) AS events FROM f GROUP BY ALL)
SELECT plain.*, {_LEGACY_COLUMNS} FROM plain JOIN ({LEGACY_FEED_SEGMENTS}) paired ON {_SEGMENT_JOIN_CONDITION}
"""

MESSAGE_SEGMENTS = f"""
WITH {_LAST_WEEK_CTES}, plain AS (SELECT {_MESSAGE_METRICS} FROM m GROUP BY ALL)
SELECT plain.*, paired.events AS legacy_events
FROM plain JOIN ({LEGACY_MESSAGE_SEGMENTS}) paired ON {_SEGMENT_JOIN_CONDITION}
"""

BOTH_SEGMENTS = f"""
WITH {_LAST_WEEK_CTES},
plain AS (
    SELECT {_FEED_METRICS}, count(*) AS events FROM f SEMI JOIN m USING (user_id) GROUP BY ALL
)
SELECT plain.* EXCLUDE (events), senders, receivers, plain.events, {_LEGACY_COLUMNS}
FROM plain JOIN ({LEGACY_BOTH_SEGMENTS}) paired ON {_SEGMENT_JOIN_CONDITION}
"""


def _sum_by(segments_sql: str, keys: str, measures: str) -> str:
    sum_exprs = ", ".join(f"sum({name})::BIGINT AS {name}" for name in measures.split())
    return f"SELECT {keys}, {sum_exprs} FROM ({segments_sql}) GROUP BY ALL"


def _feed_rollup(segments_sql: str) -> str:
    return f"""
    SELECT *, {ratio("likes", "views", 4)} AS ctr, {ratio("events", "dau", 2)} AS events_per_user
    FROM ({_sum_by(segments_sql, "event_date", "dau events views likes")})
    """


def _message_rollup(segments_sql: str) -> str:
    return f"""
    SELECT *, {ratio("events", "dau", 2)} AS messages_per_user,
           {ratio("receivers", "dau", 2)} AS receivers_per_user
    FROM ({_sum_by(segments_sql, "event_date", "dau events receivers")})
    """


def _both_rollup(segments_sql: str) -> str:
    return _sum_by(segments_sql, "event_date", "dau events views likes receivers")


def _overview(feed_sql: str, messenger_sql: str, both_sql: str) -> str:
    return f"""
    SELECT event_date, coalesce(f.dau, 0) AS feed_dau, coalesce(f.events, 0) AS feed_events,
           coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes, ctr, events_per_user,
           coalesce(m.dau, 0) AS message_dau, coalesce(m.events, 0) AS messages,
           coalesce(m.receivers, 0) AS receivers, messages_per_user, receivers_per_user,
           coalesce(b.dau, 0) AS both_dau, coalesce(b.events, 0) AS both_events,
           coalesce(b.views, 0) AS both_views, coalesce(b.likes, 0) AS both_likes,
           coalesce(b.receivers, 0) AS both_receivers
    FROM ({feed_sql}) f FULL JOIN ({messenger_sql}) m USING (event_date)
    LEFT JOIN ({both_sql}) b USING (event_date)
    """


def _os_breakdown(segments_sql: str) -> str:
    return f"""
    SELECT *, {ratio("events", "total_events", 2)} AS events_pct,
           {ratio("likes", "views", 4)} AS ctr
    FROM (SELECT *, (sum(events) OVER (PARTITION BY event_date))::BIGINT AS total_events
          FROM ({_sum_by(segments_sql, "event_date, os", "dau events views likes")})
          WHERE os IS NOT NULL)
    """


def _os_pivot(breakdown_sql: str) -> str:
    return f"""
    WITH by_os AS ({breakdown_sql})
    SELECT d.event_date, a.events_pct AS android_share, a.dau AS android_dau, a.ctr AS android_ctr,
           i.events_pct AS ios_share, i.dau AS ios_dau, i.ctr AS ios_ctr
    FROM (SELECT DISTINCT event_date FROM by_os) d
    LEFT JOIN by_os a ON a.event_date = d.event_date AND a.os = 'Android'
    LEFT JOIN by_os i ON i.event_date = d.event_date AND i.os = 'iOS'
    """


FEED_ROLLUP = _feed_rollup(FEED_SEGMENTS)
MESSAGE_ROLLUP = _message_rollup(MESSAGE_SEGMENTS)
BOTH_ROLLUP = _both_rollup(BOTH_SEGMENTS)
APP_OVERVIEW = _overview(FEED_ROLLUP, MESSAGE_ROLLUP, BOTH_ROLLUP)
OS_BREAKDOWN = _os_breakdown(FEED_SEGMENTS)
OS_PIVOT = _os_pivot(OS_BREAKDOWN)

LEGACY_FEED_ROLLUP = _feed_rollup(LEGACY_FEED_SEGMENTS)
LEGACY_MESSAGE_ROLLUP = _message_rollup(LEGACY_MESSAGE_SEGMENTS)
LEGACY_BOTH_ROLLUP = _both_rollup(LEGACY_BOTH_SEGMENTS)
LEGACY_APP_OVERVIEW = f"""
SELECT * EXCLUDE (both_receivers)
FROM ({_overview(LEGACY_FEED_ROLLUP, LEGACY_MESSAGE_ROLLUP, LEGACY_BOTH_ROLLUP)})
"""
LEGACY_OS_BREAKDOWN = _os_breakdown(LEGACY_FEED_SEGMENTS)
LEGACY_OS_PIVOT = _os_pivot(LEGACY_OS_BREAKDOWN)
