SELECT DISTINCT ON (organization_id__c)
    organization_id__c AS org_id,
    id AS account_id,
    name AS account_name,
    industry,
    segment__c AS account_segment,
    seat_tier__c AS seat_tier,
    current_arr__c AS current_arr,
    annualrevenue,
    (current_arr__c > 0) IS TRUE AS is_paying_customer,
    count(*) OVER (PARTITION BY organization_id__c) AS account_count
FROM crm_accounts
WHERE organization_id__c IS NOT NULL
ORDER BY organization_id__c, id
