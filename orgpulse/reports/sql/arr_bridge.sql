-- uses: account_per_org, merged_main_accounts
WITH customers AS (
    SELECT
        if(org_id IS NULL, segment__c, account_segment) AS account_segment,
        if(current_arr > 0, current_arr, 0) AS opening,
        if(current_arr__c > 0, current_arr__c, 0) AS closing
    FROM account_per_org
    FULL JOIN merged_main_accounts ON organization_id__c = org_id
)
SELECT
    account_segment,
    sum(opening) AS opening_arr,
    sum(if(opening = 0, closing, 0)) AS new_arr,
    sum(if(opening > 0 AND closing > opening, closing - opening, 0)) AS expansion_arr,
    sum(if(closing > 0 AND closing < opening, opening - closing, 0)) AS contraction_arr,
    sum(if(closing = 0, opening, 0)) AS churned_arr,
    sum(closing) AS closing_arr
FROM customers
WHERE opening > 0 OR closing > 0
GROUP BY account_segment
