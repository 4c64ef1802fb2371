-- uses: account_per_org, merged_main_accounts, daily_measures
WITH changed AS (
    SELECT
        coalesce(o.org_id, n.organization_id__c) AS org_id,
        o.account_id AS old_account_id,
        n.id AS new_account_id,
        o.current_arr AS old_arr,
        n.current_arr__c AS new_arr,
        o.account_segment AS old_segment,
        n.segment__c AS new_segment
    FROM account_per_org o
    FULL JOIN merged_main_accounts n ON o.org_id = n.organization_id__c
    WHERE [o.account_id, o.account_name, o.industry, o.account_segment, o.seat_tier]
            IS DISTINCT FROM [n.id, n.name, n.industry, n.segment__c, n.seat_tier__c]
        OR [o.current_arr, o.annualrevenue] IS DISTINCT FROM [n.current_arr__c, n.annualrevenue]
)
SELECT *, (SELECT count(*) FROM daily_measures m WHERE m.org_id = changed.org_id) AS mart_rows
FROM changed
