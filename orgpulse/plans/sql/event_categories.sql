-- The category of every event name that occurs, the null name included.
SELECT DISTINCT
    event,
    CASE
        WHEN starts_with(event, 'issue:') THEN 'Issue Management'
        WHEN regexp_matches(event, '(?s)ai.') THEN 'AI Features'
        WHEN starts_with(event, 'frontend:') THEN 'Frontend/Navigation'
        WHEN regexp_matches(event, '(?s)^knowledge.base:') THEN 'Knowledge Base'
        ELSE 'Other'
    END AS event_category
FROM product_events
