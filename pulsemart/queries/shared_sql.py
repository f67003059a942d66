"""SQL fragments shared by the DuckDB reference queries.

The queries favor obvious correctness over speed, and duplicate constants rather than import them.
They require a view for each table in the data directory and a UTC session time zone.
"""


def ratio(numerator: str, denominator: str, scale: int | None = None) -> str:
    """Build a division that is null for a zero divisor, rounded half to even if ``scale`` is set."""
    quotient = f"(({numerator}) / nullif({denominator}, 0))::DOUBLE"
    return (
        quotient
        if scale is None
        else f"(round_even({quotient} * 1e{scale}, 0) / 1e{scale})"
    )


def age_group(age: str) -> str:
    """Build a CASE expression that maps an age to its age group label."""
    return f"""CASE
        WHEN {age} BETWEEN 1 AND 18 THEN 'До 18'
        WHEN {age} BETWEEN 19 AND 25 THEN '18-25'
        WHEN {age} BETWEEN 26 AND 35 THEN '25-35'
        WHEN {age} BETWEEN 36 AND 45 THEN '35-45'
        WHEN {age} BETWEEN 46 AND 55 THEN '45-55'
        WHEN {age} BETWEEN 56 AND 100 THEN '55+'
    END"""


VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

IS_YESTERDAY = "event_date = DATE '2024-01-08'"
IN_LAST_WEEK = "event_date BETWEEN DATE '2024-01-02' AND DATE '2024-01-08'"

LOG_CTES = """
all_rows AS (
    SELECT * REPLACE (time::TIMESTAMP AS time, loaded_at::TIMESTAMP AS loaded_at),
           time::DATE AS event_date,
           time_bucket(INTERVAL 15 MINUTE, time::TIMESTAMP) AS part_time
    FROM (SELECT 'feed' AS service, * FROM feed_actions
          UNION ALL BY NAME
          SELECT 'messenger' AS service, * FROM message_actions)
),
counted AS (SELECT * FROM all_rows WHERE user_id IS NOT NULL AND time IS NOT NULL),
feed AS (SELECT * FROM counted WHERE service = 'feed'),
sent AS (SELECT * FROM counted WHERE service = 'messenger'),
delivered AS (SELECT * FROM sent WHERE receiver_id IS NOT NULL)
"""
