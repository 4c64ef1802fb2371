-- How often each event other than an AI event is followed by each other, or by the session's end.
-- uses: session_events
WITH steps AS (
    SELECT
        event,
        is_ai_event,
        lead(event) OVER in_session AS next_event,
        lead(is_ai_event) OVER in_session = 1 AS reaches_ai
    FROM session_events
    WHERE event IS NOT NULL
    WINDOW in_session AS (PARTITION BY distinct_id, session_no ORDER BY "timestamp", uuid)
)
SELECT event, next_event, reaches_ai, count(*) AS times
FROM steps
WHERE is_ai_event = 0
GROUP BY ALL
