-- uses: stg_product_events
WITH seats AS (
    SELECT
        organization_id AS org_id,
        is_deactivated IS TRUE AS deactivated,
        EXISTS (
            FROM stg_product_events
            WHERE distinct_id = id
                AND event_source = 'user_level'
                AND activity_date >= DATE '2025-06-30' - 30
        ) AS active
    FROM product_users
    WHERE organization_id IS NOT NULL
)
SELECT
    org_id,
    count(*) AS seats,
    count(*) FILTER (deactivated) AS deactivated_seats,
    count(*) FILTER (active) AS active_seats,
    count(*) FILTER (NOT active AND NOT deactivated) AS idle_seats,
    count(*) FILTER (active AND deactivated) AS deactivated_but_active,
    count(*) FILTER (active) / count(*) AS seat_utilisation
FROM seats
GROUP BY org_id
