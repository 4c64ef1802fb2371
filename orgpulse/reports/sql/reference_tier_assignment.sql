-- uses: fct_reference_readiness_30d
SELECT
    * EXCLUDE (engagement_level, _loaded_at),
    CASE
        WHEN (arr > 0) IS NOT TRUE OR retention_risk = 'High' THEN 'Not Ready'
        WHEN case_study_ready THEN 'Tier 1'
        WHEN reference_readiness_score >= 90 THEN 'Tier 2'
        WHEN reference_readiness_score >= 80 THEN 'Tier 3'
        ELSE 'Not Ready'
    END AS reference_tier
FROM fct_reference_readiness_30d
