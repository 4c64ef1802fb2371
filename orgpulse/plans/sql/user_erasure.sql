-- uses: event_org_mapping, stg_product_events
WITH erased AS (
    SELECT id
    FROM user_updates
    WHERE NOT starts_with(id, 'org-')
    QUALIFY is_deleted
        AND row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
days AS (
    SELECT list(DISTINCT distinct_id) AS senders, bool_and(distinct_id IN (FROM erased)) AS is_gone
    FROM event_org_mapping
    GROUP BY org_id, activity_date
)
SELECT
    id AS user_id,
    organization_id AS org_id,
    (SELECT count(*) FROM product_events WHERE distinct_id = id) AS raw_rows,
    (SELECT count(*) FROM stg_product_events WHERE distinct_id = id) AS staged_events,
    (SELECT count(*) FROM days WHERE list_contains(senders, id)) AS mart_rows_affected,
    (SELECT count(*) FROM days WHERE list_contains(senders, id) AND is_gone) AS mart_rows_removed
FROM erased
LEFT JOIN product_users USING (id)
