-- The paying customers' health on the date of the CRM snapshot, and their ARR then and now.
-- uses: health_scores, account_per_org, merged_main_accounts
SELECT h.*, current_arr AS arr, if(current_arr__c > 0, current_arr__c, 0) AS later_arr
FROM health_scores h
JOIN account_per_org USING (org_id)
LEFT JOIN merged_main_accounts ON organization_id__c = h.org_id
WHERE last_date = DATE '2025-05-31' AND current_arr > 0
