-- uses: reference_tier_assignment
WITH outcomes(check_name, column_name, failures) AS (
    SELECT 'unique', 'org_id', count(org_id)
    FROM (SELECT org_id FROM reference_tier_assignment GROUP BY org_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'org_id', count(*) FROM reference_tier_assignment WHERE org_id IS NULL
    UNION ALL
    SELECT 'accepted_values', 'reference_tier', count(*)
    FROM reference_tier_assignment
    WHERE reference_tier NOT IN ('Tier 1', 'Tier 2', 'Tier 3', 'Not Ready')
)
SELECT
    'reference_tier_assignment' AS model, check_name, column_name,
    (SELECT count(*) FROM reference_tier_assignment) AS rows_checked,
    failures, failures = 0 AS passed
FROM outcomes
