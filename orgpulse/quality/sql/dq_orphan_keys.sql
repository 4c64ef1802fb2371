-- uses: stg_product_events
WITH named(relation, org_id) AS (
    SELECT 'user', organization_id FROM product_users
    UNION ALL SELECT 'account', organization_id__c FROM crm_accounts
    UNION ALL SELECT 'event', org_id_direct FROM stg_product_events
)
SELECT relation, org_id, count(*) AS row_count
FROM named
ANTI JOIN product_orgs ON id = org_id
WHERE org_id IS NOT NULL
GROUP BY ALL
