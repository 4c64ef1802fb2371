-- uses: health_scores
WITH mondays AS (
    SELECT *, list_position(['Low', 'Medium', 'High'], retention_risk) AS severity
    FROM health_scores
    WHERE isodow(last_date) = 1
)
SELECT
    m.org_id,
    m.last_date AS score_date,
    m.active_days,
    m.health_score,
    m.retention_risk,
    CAST(m.health_score - earlier.health_score AS DECIMAL(18, 1)) AS score_change,
    (m.severity > earlier.severity) IS TRUE AS risk_worsened
FROM mondays m
LEFT JOIN mondays earlier ON earlier.org_id = m.org_id AND earlier.last_date = m.last_date - 7
