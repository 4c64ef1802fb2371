-- uses: account_per_org
WITH RECURSIVE traits(id, kind, trait) AS (
    SELECT id, 'domain', nullif(lower(trim(domain, ' ')), '') FROM product_orgs
    UNION
    SELECT o.id, 'name', nullif(lower(trim(a.name, ' ')), '')
    FROM crm_accounts a
    JOIN product_orgs o ON o.id = organization_id__c
),
related(a, b) AS (SELECT DISTINCT a.id, b.id FROM traits a JOIN traits b USING (kind, trait)),
reachable(org_id, other) AS (
    SELECT id, id FROM product_orgs
    UNION
    SELECT org_id, b FROM reachable JOIN related ON a = other
)
SELECT
    r.org_id,
    min(other) AS family_id,
    count(*) AS family_size,
    sum(if(current_arr > 0, current_arr, 0)) AS family_arr
FROM reachable r
LEFT JOIN account_per_org a ON a.org_id = other
GROUP BY r.org_id
