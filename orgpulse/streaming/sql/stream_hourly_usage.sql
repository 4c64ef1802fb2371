-- uses: timed_event_versions, sender_orgs, event_categories
SELECT
    date_trunc('hour', "timestamp") AS hour_start,
    org_id,
    event_category,
    count(*) AS event_count,
    count(*) FILTER (starts_with(distinct_id, 'org-')) AS system_events
FROM timed_event_versions v
JOIN sender_orgs USING (distinct_id)
JOIN event_categories c ON v.event IS NOT DISTINCT FROM c.event
GROUP BY ALL
