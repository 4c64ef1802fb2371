-- uses: event_properties
WITH RECURSIVE links(a, b) AS (
    SELECT distinct_id, content ->> 'previous_id' AS previous_id
    FROM event_properties
    WHERE event = 'identity:linked'
        AND json_type(content, '$.previous_id') = 'VARCHAR'
        AND distinct_id <> '' AND NOT starts_with(distinct_id, 'org-')
        AND previous_id <> '' AND NOT starts_with(previous_id, 'org-')
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reachable(distinct_id, other) AS (
    SELECT a, a FROM both_ways
    UNION
    SELECT distinct_id, b FROM reachable JOIN both_ways ON a = other
)
SELECT
    distinct_id,
    min(other) AS identity_id,
    count(*) AS group_size,
    count(id) AS known_users,
    if(count(DISTINCT organization_id) = 1, min(organization_id), NULL) AS org_id,
    (SELECT count(*) FROM stg_product_events s WHERE s.distinct_id = r.distinct_id) AS event_count
FROM reachable r
LEFT JOIN product_users ON id = other
GROUP BY distinct_id
