-- uses: stg_product_events, sender_orgs
WITH attributed AS (
    SELECT DISTINCT ON (uuid)
        distinct_id,
        activity_date,
        s.org_id AS snapshot_org_id,
        CASE
            WHEN org_id_direct IS NOT NULL OR u.id IS NULL THEN s.org_id
            WHEN NOT is_deleted THEN u.organization_id
        END AS org_id
    FROM stg_product_events
    LEFT JOIN sender_orgs s USING (distinct_id)
    LEFT JOIN user_updates u ON u.id = distinct_id AND changed_at <= "timestamp"
    WHERE "timestamp" IS NOT NULL
    ORDER BY uuid, changed_at DESC, change_id DESC
)
SELECT
    org_id,
    activity_date,
    count(*) AS event_count,
    count(DISTINCT distinct_id) AS unique_user_count,
    count(*) FILTER (org_id IS DISTINCT FROM snapshot_org_id) AS reattributed_events
FROM attributed
WHERE org_id IS NOT NULL
GROUP BY ALL
