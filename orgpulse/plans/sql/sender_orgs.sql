-- Every sender that belongs to an organization.
SELECT DISTINCT
    distinct_id,
    if(starts_with(distinct_id, 'org-'), distinct_id[5:], organization_id) AS org_id
FROM product_events
LEFT JOIN product_users ON id = distinct_id
WHERE org_id IS NOT NULL
