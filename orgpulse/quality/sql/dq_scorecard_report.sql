-- uses: fct_customer_ai_adoption_30d, fct_reference_readiness_30d
WITH adoption AS (FROM fct_customer_ai_adoption_30d),
readiness AS (FROM fct_reference_readiness_30d),
on_adoption(check_name, column_name, failures) AS (
    SELECT 'unique', 'org_id', count(org_id)
    FROM (SELECT org_id FROM adoption GROUP BY org_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'org_id', count(*) FROM adoption WHERE org_id IS NULL
    UNION ALL
    SELECT 'not_null', 'effective_adoption_score', count(*)
    FROM adoption WHERE effective_adoption_score IS NULL
    UNION ALL
    SELECT 'accepted_range', 'effective_adoption_score', count(*)
    FROM adoption WHERE effective_adoption_score NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'accepted_values', 'adoption_tier', count(*)
    FROM adoption WHERE adoption_tier NOT IN ('Champion', 'Adopter', 'Growing', 'At-Risk')
),
on_readiness(check_name, column_name, failures) AS (
    SELECT 'unique', 'org_id', count(org_id)
    FROM (SELECT org_id FROM readiness GROUP BY org_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'org_id', count(*) FROM readiness WHERE org_id IS NULL
    UNION ALL
    SELECT 'accepted_range', 'health_score', count(*)
    FROM readiness WHERE health_score NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'accepted_range', 'reference_readiness_score', count(*)
    FROM readiness WHERE reference_readiness_score NOT BETWEEN 0 AND 100
)
SELECT 'fct_customer_ai_adoption_30d' AS model, *, failures = 0 AS passed FROM on_adoption
UNION ALL
SELECT 'fct_reference_readiness_30d', *, failures = 0 FROM on_readiness
