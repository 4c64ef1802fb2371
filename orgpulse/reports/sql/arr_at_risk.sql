-- uses: fct_reference_readiness_30d
SELECT
    account_segment,
    coalesce(r.retention_risk, 'Unscored') AS retention_risk,
    count(*) AS org_count,
    sum(current_arr) AS total_arr,
    total_arr / sum(total_arr) OVER (PARTITION BY account_segment) AS share_of_segment_arr,
    avg(CAST(health_score AS DOUBLE)) AS mean_health_score
FROM account_per_org
LEFT JOIN fct_reference_readiness_30d r USING (org_id)
WHERE is_paying_customer
GROUP BY account_segment, r.retention_risk
