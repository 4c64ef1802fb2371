-- uses: event_org_mapping, account_per_org
WITH scores AS (
    SELECT
        org_id,
        score_date,
        (20000 * count(ai_feature_category) + count(*)) // (2 * count(*)) * 0.01 AS share,
        0.4 * share + 3 * count(DISTINCT ai_feature_category) + 25.5 AS score,
        CASE
            WHEN score >= 90 THEN 'Champion'
            WHEN score >= 70 THEN 'Adopter'
            WHEN score >= 50 THEN 'Growing'
            ELSE 'At-Risk'
        END AS tier
    FROM event_org_mapping
    JOIN (VALUES (DATE '2025-05-31'), (DATE '2025-06-30')) AS t(score_date)
        ON activity_date BETWEEN score_date - 30 AND score_date
    GROUP BY org_id, score_date
    HAVING count(ai_feature_category) > 0
)
SELECT
    coalesce(earlier.tier, 'None') AS from_tier,
    coalesce(later.tier, 'None') AS to_tier,
    count(*) AS org_count,
    sum(if(current_arr > 0, current_arr, 0)) AS total_arr,
    avg(CAST(round(later.score, 1) - round(earlier.score, 1) AS DOUBLE)) AS mean_score_change
FROM (FROM scores WHERE score_date = DATE '2025-05-31') earlier
FULL JOIN (FROM scores WHERE score_date = DATE '2025-06-30') later USING (org_id)
LEFT JOIN account_per_org USING (org_id)
GROUP BY ALL
