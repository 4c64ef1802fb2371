-- Each organization's main account once the CRM's change log is applied.
WITH newest AS (
    SELECT DISTINCT ON (id) * FROM account_updates ORDER BY id, changed_at DESC, change_id DESC
),
merged AS (
    SELECT * FROM crm_accounts ANTI JOIN newest USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM newest WHERE NOT is_deleted
)
SELECT DISTINCT ON (organization_id__c) *
FROM merged
WHERE organization_id__c IS NOT NULL
ORDER BY organization_id__c, id
