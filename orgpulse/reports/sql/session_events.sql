-- People's events with the number of their session among that person's sessions.
-- uses: user_events
WITH marked AS (
    SELECT
        *,
        ("timestamp" <= lag("timestamp") OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM user_events
    WHERE "timestamp" IS NOT NULL
    WINDOW in_order AS (PARTITION BY distinct_id ORDER BY "timestamp", uuid)
)
SELECT
    *,
    count(*) FILTER (opens) OVER (PARTITION BY distinct_id ORDER BY "timestamp", uuid) AS session_no
FROM marked
