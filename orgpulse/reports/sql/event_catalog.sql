-- uses: stg_product_events, sender_orgs
SELECT
    event,
    event_category,
    CASE
        WHEN starts_with(event, 'issue:') THEN 'Issue Management'
        WHEN contains(event, 'ai_') THEN 'AI Features'
        WHEN starts_with(event, 'frontend:') THEN 'Frontend/Navigation'
        WHEN starts_with(event, 'knowledge_base:') THEN 'Knowledge Base'
        ELSE 'Other'
    END AS strict_category,
    strict_category <> event_category AS category_differs,
    count(*) AS event_count,
    count(DISTINCT org_id) AS org_count,
    min(activity_date) AS first_date,
    max(activity_date) AS last_date
FROM stg_product_events
LEFT JOIN sender_orgs USING (distinct_id)
GROUP BY event, event_category
