WITH states AS (
    SELECT
        id, changed_at,
        CASE WHEN is_deleted IS NOT TRUE THEN struct_pack(
            organization_id__c, name, industry, segment__c, seat_tier__c, current_arr__c, annualrevenue
        ) END AS content
    FROM (FROM crm_accounts UNION ALL BY NAME FROM account_updates)
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns
)
SELECT
    id,
    row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS version_no,
    content.*,
    changed_at AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current
FROM periods
WHERE content IS NOT NULL
