-- uses: winning_deliveries, event_categories
SELECT
    uuid,
    w.event,
    distinct_id,
    "timestamp",
    CAST("timestamp" AS DATE) AS activity_date,
    if(starts_with(distinct_id, 'org-'), distinct_id[5:], NULL) AS org_id_direct,
    if(org_id_direct IS NULL, 'user_level', 'system_level') AS event_source,
    event_category
FROM winning_deliveries w
JOIN event_categories c ON w.event IS NOT DISTINCT FROM c.event
