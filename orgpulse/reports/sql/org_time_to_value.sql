-- uses: event_org_mapping
WITH ages AS (
    SELECT
        id AS org_id,
        CAST(created_at AS DATE) AS created_date,
        CAST(activity_date - CAST(created_at AS DATE) AS INT) AS age,
        event_category
    FROM product_orgs
    LEFT JOIN event_org_mapping e
        ON e.org_id = id AND activity_date BETWEEN CAST(created_at AS DATE) AND DATE '2025-06-30'
)
SELECT
    org_id,
    created_date,
    min(age) AS days_to_first_event,
    min(age) FILTER (event_category = 'AI Features') AS days_to_first_ai,
    min(age) FILTER (event_category = 'Knowledge Base') AS days_to_first_kb,
    count(DISTINCT age) FILTER (age < 30) AS active_days_first_30
FROM ages
WHERE created_date BETWEEN DATE '2025-02-01' AND DATE '2025-06-30'
GROUP BY ALL
