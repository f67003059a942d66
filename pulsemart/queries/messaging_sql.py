"""DuckDB reference SQL for the ``messaging`` queries."""

from pulsemart.queries.shared_sql import LOG_CTES, age_group

USER_MESSAGES = f"""
WITH {LOG_CTES},
outgoing AS (
    SELECT event_date, user_id, count(*) AS messages, count(DISTINCT receiver_id) AS people
    FROM delivered GROUP BY ALL
),
incoming AS (
    SELECT event_date, receiver_id AS user_id, count(*) AS messages,
           count(DISTINCT delivered.user_id) AS people
    FROM delivered GROUP BY ALL
)
SELECT event_date, user_id, coalesce(i.messages, 0) AS messages_received,
       coalesce(o.messages, 0) AS messages_sent, coalesce(i.people, 0) AS users_received,
       coalesce(o.people, 0) AS users_sent
FROM outgoing o FULL JOIN incoming i USING (event_date, user_id)
"""

PAIR_TRAFFIC = f"""
WITH {LOG_CTES},
pairs AS (SELECT event_date, user_id, receiver_id, count(*) AS messages FROM delivered GROUP BY ALL)
SELECT *, (sum(messages) OVER sender)::BIGINT AS sender_messages,
       count(*) OVER sender AS sender_contacts,
       (sum(messages) OVER receiver)::BIGINT AS receiver_messages,
       count(*) OVER receiver AS receiver_contacts,
       (EXISTS (SELECT 1 FROM pairs back WHERE back.event_date = p.event_date
                AND back.user_id = p.receiver_id AND back.receiver_id = p.user_id))::INT
           AS is_mutual
FROM pairs p
WINDOW sender AS (PARTITION BY event_date, user_id),
       receiver AS (PARTITION BY event_date, receiver_id)
"""

LEGACY_GAP = f"""
WITH {LOG_CTES},
marked AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM delivered own WHERE own.event_date = d.event_date
                          AND own.user_id = d.receiver_id) AS only_receives
    FROM delivered d
)
SELECT event_date, count(*) AS messages, count(DISTINCT (user_id, receiver_id)) AS pairs,
       messages - pairs AS uncounted_repeats,
       count(DISTINCT receiver_id) FILTER (only_receives) AS receive_only_users,
       count(*) FILTER (only_receives) AS receive_only_messages,
       receive_only_messages / messages AS receive_only_share
FROM marked GROUP BY event_date
"""

FLOWS_BY_AGE = f"""
WITH {LOG_CTES},
ages AS (SELECT user_id, time, max(age) AS age FROM counted WHERE age IS NOT NULL GROUP BY ALL)
SELECT coalesce({age_group("d.age")}, 'unknown') AS sender_group,
       coalesce({age_group("a.age")}, 'unknown') AS receiver_group,
       count(*) AS messages, count(DISTINCT (d.user_id, d.receiver_id)) AS pairs
FROM delivered d ASOF LEFT JOIN ages a ON d.receiver_id = a.user_id AND d.time >= a.time
GROUP BY ALL
"""

# Only a node with a lower ID than all its neighbours can have the minimum ID in its component.
COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([user_id, receiver_id]) AS a, unnest([receiver_id, user_id]) AS b
    FROM message_actions WHERE user_id <> receiver_id
),
reached (origin, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = node WHERE b > origin
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT node AS user_id, min(origin) AS component_id FROM reached GROUP BY ALL)
"""

REPLY_TIMES = f"""
WITH {LOG_CTES},
talk AS (SELECT * FROM delivered WHERE user_id <> receiver_id),
waits AS (
    SELECT m.event_date, (epoch_us(r.time) - epoch_us(m.time)) / 1e6 AS seconds,
           CASE WHEN seconds <= 86400 THEN seconds END AS wait
    FROM talk m ASOF LEFT JOIN talk r
        ON r.user_id = m.receiver_id AND r.receiver_id = m.user_id AND m.time < r.time
)
SELECT event_date, count(*) AS messages, count(wait) AS answered,
       count(wait) / count(*) AS reply_rate, quantile_cont(wait, 0.5) AS wait_p50,
       quantile_cont(wait, 0.9) AS wait_p90
FROM waits GROUP BY ALL
"""
