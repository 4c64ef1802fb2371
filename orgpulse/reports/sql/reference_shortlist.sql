-- uses: fct_reference_readiness_30d, fct_customer_ai_adoption_30d
SELECT
    industry,
    row_number() OVER (
        PARTITION BY industry
        ORDER BY case_study_ready DESC, reference_readiness_score DESC, r.arr DESC, org_id
    ) AS shortlist_rank,
    org_id, r.org_name, r.arr, reference_readiness_score, case_study_ready, adoption_tier
FROM fct_reference_readiness_30d r
JOIN account_per_org USING (org_id)
LEFT JOIN fct_customer_ai_adoption_30d USING (org_id)
WHERE r.arr > 0 AND retention_risk <> 'High'
QUALIFY shortlist_rank <= 5
