-- uses: event_org_mapping
SELECT org_id, activity_date, count(id) AS row_count
FROM (SELECT DISTINCT org_id, activity_date FROM event_org_mapping)
JOIN crm_accounts ON organization_id__c = org_id
GROUP BY ALL
HAVING row_count > 1
