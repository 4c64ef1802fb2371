-- uses: session_events
SELECT
    distinct_id,
    min("timestamp") AS session_start,
    max("timestamp") AS session_end,
    org_id,
    count(*) AS event_count,
    count(*) FILTER (is_ai_event = 1) AS ai_events,
    count(DISTINCT event_category) AS category_count,
    first(event ORDER BY "timestamp", uuid) AS entry_event
FROM session_events
GROUP BY distinct_id, org_id, session_no
