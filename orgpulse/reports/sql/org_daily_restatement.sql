-- uses: daily_measures, users_merge
WITH restated AS (
    SELECT
        coalesce(org_id_direct, organization_id) AS org_id,
        activity_date,
        count(*) AS events,
        count(DISTINCT distinct_id) AS users
    FROM stg_product_events
    LEFT JOIN users_merge ON id = distinct_id
    WHERE org_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(o.org_id, n.org_id) AS org_id,
    coalesce(o.activity_date, n.activity_date) AS activity_date,
    coalesce(o.total_event_count, 0) AS old_event_count,
    coalesce(n.events, 0) AS new_event_count,
    coalesce(o.unique_user_count, 0) AS old_user_count,
    coalesce(n.users, 0) AS new_user_count,
    new_event_count - old_event_count AS event_delta
FROM daily_measures o
FULL JOIN restated n
    ON o.org_id = n.org_id AND o.activity_date IS NOT DISTINCT FROM n.activity_date
WHERE event_delta <> 0 OR old_user_count <> new_user_count
