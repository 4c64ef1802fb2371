-- The usage measures of each organization-day.
-- uses: event_org_mapping
WITH counted AS (
    SELECT *, nullif(count(event) OVER (PARTITION BY org_id, activity_date, event), 0) AS namesakes
    FROM event_org_mapping
)
SELECT
    org_id,
    activity_date,
    count(uuid) AS total_event_count,
    count(DISTINCT distinct_id) AS unique_user_count,
    count(DISTINCT event) AS distinct_event_types,
    count(DISTINCT event_category) AS distinct_feature_categories,
    first(event ORDER BY namesakes DESC NULLS LAST, event DESC) AS top_event_type,
    max(namesakes) AS top_event_count,
    CAST(
        (200 * total_event_count + unique_user_count) // (2 * unique_user_count) * 0.01
        AS DECIMAL(18, 2)
    ) AS avg_events_per_user,
    count(*) FILTER (event_category = 'Issue Management') AS issue_events,
    count(*) FILTER (event_category = 'AI Features') AS ai_events,
    count(*) FILTER (event_category = 'Frontend/Navigation') AS frontend_events,
    count(*) FILTER (event_category = 'Knowledge Base') AS kb_events,
    array_to_string(list_sort(list(DISTINCT event_category)), ', ') AS feature_categories_used
FROM counted
GROUP BY org_id, activity_date
