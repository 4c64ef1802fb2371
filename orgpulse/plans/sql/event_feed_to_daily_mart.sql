-- uses: event_feed_load, daily_measures
WITH deliveries AS (
    SELECT uuid, event, distinct_id, "timestamp", _airbyte_extracted_at
    FROM product_events
    WHERE _airbyte_meta.changes IS NULL
    UNION ALL
    SELECT uuid, event, distinct_id, "timestamp", _airbyte_extracted_at
    FROM event_feed_load
    WHERE NOT is_flagged
),
winners AS (
    SELECT DISTINCT ON (uuid) *
    FROM deliveries
    ORDER BY
        uuid, _airbyte_extracted_at DESC,
        "timestamp" DESC NULLS LAST, event NULLS LAST, distinct_id NULLS LAST
),
refreshed AS (
    SELECT
        if(starts_with(distinct_id, 'org-'), distinct_id[5:], organization_id) AS org_id,
        CAST("timestamp" AS DATE) AS activity_date,
        count(*) AS events,
        count(DISTINCT distinct_id) AS users,
        count(*) FILTER (regexp_matches(event, '(?s)ai.') AND NOT starts_with(event, 'issue:'))
            AS ai_events
    FROM winners
    LEFT JOIN product_users ON id = distinct_id
    WHERE org_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(o.org_id, n.org_id) AS org_id,
    coalesce(o.activity_date, n.activity_date) AS activity_date,
    CASE WHEN o.org_id IS NULL THEN 'inserted' WHEN n.org_id IS NULL THEN 'deleted' ELSE 'updated'
        END AS change_type,
    o.total_event_count AS old_event_count,
    n.events AS new_event_count,
    o.unique_user_count AS old_user_count,
    n.users AS new_user_count,
    o.ai_events AS old_ai_events,
    n.ai_events AS new_ai_events
FROM daily_measures o
FULL JOIN refreshed n
    ON o.org_id = n.org_id AND o.activity_date IS NOT DISTINCT FROM n.activity_date
WHERE [o.total_event_count, o.unique_user_count, o.ai_events]
    IS DISTINCT FROM [n.events, n.users, n.ai_events]
