-- uses: event_org_mapping
WITH lost AS (
    SELECT *, lower(trim(distinct_id, ' ')) AS tidied
    FROM stg_product_events
    ANTI JOIN event_org_mapping USING (uuid)
)
SELECT
    distinct_id,
    CASE
        WHEN coalesce(distinct_id, '') = '' THEN 'no_id'
        WHEN distinct_id IN (SELECT id FROM product_users) THEN 'user_without_org'
        WHEN tidied IN (SELECT id FROM product_users) THEN 'near_match'
        WHEN starts_with(tidied, 'org-') THEN 'near_match'
        WHEN starts_with(distinct_id, 'anon-') THEN 'anonymous'
        ELSE 'unknown'
    END AS reason,
    count(*) AS event_count,
    count(*) FILTER (event_category = 'AI Features') AS ai_events,
    min(activity_date) AS first_date,
    max(activity_date) AS last_date
FROM lost
GROUP BY distinct_id, tidied
