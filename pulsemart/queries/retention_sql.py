"""DuckDB reference SQL for the ``retention`` queries."""

from pulsemart.queries.shared_sql import IN_LAST_WEEK, LOG_CTES


def _cohorts(history_filter: str) -> str:
    return f"""
    WITH {LOG_CTES},
    starts AS (
        SELECT service, user_id, min(event_date) AS start_date FROM counted WHERE {history_filter}
        GROUP BY ALL
    )
    SELECT service, event_date, start_date, source, count(DISTINCT user_id) AS users
    FROM counted JOIN starts USING (service, user_id)
    WHERE {IN_LAST_WEEK} AND start_date >= DATE '2024-01-02' GROUP BY ALL
    """


def _filter_service(cohorts_sql: str, service: str) -> str:
    return (
        f"SELECT * EXCLUDE (service) FROM ({cohorts_sql}) WHERE service = '{service}'"
    )


def _rates(cohorts_sql: str) -> str:
    return f"""
    SELECT service, source, start_date, event_date, (event_date - start_date)::INT AS day,
           (row_number() OVER cohort - 1)::INT AS row_index, users,
           first_value(users) OVER cohort AS cohort_size, users / cohort_size AS rate
    FROM ({cohorts_sql}) WHERE source IN ('ads', 'organic')
    WINDOW cohort AS (PARTITION BY service, source, start_date ORDER BY event_date)
    """


def _matrix(rates_sql: str) -> str:
    pivot_exprs = ", ".join(
        f"max(rate) FILTER (event_date = DATE '2024-01-01' + {n}) AS rate_{n}"
        for n in range(1, 8)
    )
    return f"SELECT service, source, start_date, cohort_size, {pivot_exprs} FROM ({rates_sql}) GROUP BY ALL"


COHORT_COUNTS = _cohorts("true")
FEED_COHORT_COUNTS = _filter_service(COHORT_COUNTS, "feed")
MESSAGE_COHORT_COUNTS = _filter_service(COHORT_COUNTS, "messenger")
RETENTION_RATES = _rates(COHORT_COUNTS)
RETENTION_MATRIX = _matrix(RETENTION_RATES)

LEGACY_COHORT_COUNTS = _cohorts(IN_LAST_WEEK)
LEGACY_FEED_COHORT_COUNTS = _filter_service(LEGACY_COHORT_COUNTS, "feed")
LEGACY_MESSAGE_COHORT_COUNTS = _filter_service(LEGACY_COHORT_COUNTS, "messenger")
LEGACY_RETENTION_RATES = _rates(LEGACY_COHORT_COUNTS)
LEGACY_RETENTION_MATRIX = _matrix(LEGACY_RETENTION_RATES)

RETENTION_CURVE = f"""
WITH {LOG_CTES},
past AS (SELECT * FROM counted WHERE event_date < DATE '2024-01-09'),
starts AS (
    SELECT service, user_id, source, event_date AS start_date FROM past
    QUALIFY row_number() OVER (PARTITION BY service, user_id ORDER BY time, source NULLS LAST) = 1
),
chances AS (
    SELECT *, unnest(generate_series(0, DATE '2024-01-08' - start_date))::INT AS day
    FROM starts WHERE source IN ('ads', 'organic')
)
SELECT c.service, source, day, count(*) AS eligible, count(v.user_id) AS retained,
       retained / eligible AS rate
FROM chances c LEFT JOIN (SELECT DISTINCT service, user_id, event_date FROM past) v
    ON v.service = c.service AND v.user_id = c.user_id AND v.event_date = start_date + day
GROUP BY c.service, source, day
"""

DECAY_FIT = f"""
SELECT service, source, count(*) AS points, regr_intercept(ln(rate), ln(day)) AS intercept,
       regr_slope(ln(rate), ln(day)) AS slope, exp(intercept) * pow(60, slope) AS day_60_rate
FROM ({RETENTION_CURVE}) WHERE day >= 1 AND rate > 0
GROUP BY service, source HAVING count(*) >= 2
"""

FIRST_SEEN = f"""
WITH {LOG_CTES}
SELECT service, user_id, min(event_date) AS start_date, max(event_date) AS last_date,
       count(*) AS events
FROM counted GROUP BY ALL
"""

RETURN_OUTCOMES = f"""
WITH {LOG_CTES}
SELECT user_id, count(DISTINCT event_date)::INT AS active_days,
       (DATE '2024-01-02' - max(event_date))::INT AS idle_days,
       (user_id IN (SELECT user_id FROM counted WHERE {IN_LAST_WEEK}))::INT AS returned
FROM counted WHERE event_date < DATE '2024-01-02' GROUP BY user_id
"""
