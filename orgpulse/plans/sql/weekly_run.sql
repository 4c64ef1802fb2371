-- uses: fct_reference_readiness_30d, fct_customer_ai_adoption_30d
SELECT
    org_id,
    row_number() OVER (ORDER BY reference_readiness_score DESC, org_id) AS readiness_position,
    r.org_name, r.arr, health_score, reference_readiness_score, retention_risk, case_study_ready,
    ai_tickets_pct, effective_adoption_score, adoption_tier
FROM fct_reference_readiness_30d r
LEFT JOIN fct_customer_ai_adoption_30d USING (org_id)
