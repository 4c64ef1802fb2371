-- uses: event_org_mapping
SELECT
    org_id,
    activity_date,
    event,
    count(*) AS event_count,
    rank() OVER (org_day ORDER BY count(*) DESC) AS event_rank,
    row_number() OVER (org_day ORDER BY count(*) DESC, event DESC) = 1 AS is_top_event
FROM event_org_mapping
WHERE event IS NOT NULL
GROUP BY org_id, activity_date, event
WINDOW org_day AS (PARTITION BY org_id, activity_date)
