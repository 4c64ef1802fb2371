-- uses: stg_product_events, stg_users, dim_organizations
WITH outcomes(model, check_name, column_name, failures) AS (
    SELECT 'stg_product_events', 'unique', 'uuid', count(uuid)
    FROM (SELECT uuid FROM stg_product_events GROUP BY uuid HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_product_events', 'not_null', 'uuid', count(*)
    FROM stg_product_events WHERE uuid IS NULL
    UNION ALL
    SELECT 'stg_product_events', 'not_null', 'event', count(*)
    FROM stg_product_events WHERE event IS NULL
    UNION ALL
    SELECT 'stg_product_events', 'not_null', 'activity_date', count(*)
    FROM stg_product_events WHERE activity_date IS NULL
    UNION ALL
    SELECT 'stg_product_events', 'accepted_values', 'event_source', count(*)
    FROM stg_product_events WHERE event_source NOT IN ('system_level', 'user_level')
    UNION ALL
    SELECT 'stg_product_events', 'accepted_values', 'event_category', count(*)
    FROM stg_product_events
    WHERE event_category
        NOT IN ('Issue Management', 'AI Features', 'Frontend/Navigation', 'Knowledge Base', 'Other')
    UNION ALL
    SELECT 'stg_users', 'unique', 'user_id', count(user_id)
    FROM (SELECT user_id FROM stg_users GROUP BY user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_users', 'not_null', 'user_id', count(*) FROM stg_users WHERE user_id IS NULL
    UNION ALL
    SELECT 'dim_organizations', 'unique', 'organization_id', count(organization_id)
    FROM (SELECT organization_id FROM dim_organizations GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_organizations', 'not_null', 'organization_id', count(*)
    FROM dim_organizations WHERE organization_id IS NULL
)
SELECT *, failures = 0 AS passed FROM outcomes
