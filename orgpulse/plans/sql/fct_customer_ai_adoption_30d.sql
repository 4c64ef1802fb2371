-- uses: event_org_mapping, account_per_org
WITH usage AS (
    SELECT
        org_id,
        list_sort(list(DISTINCT ai_feature_category) FILTER (is_ai_event = 1)) AS features,
        count(ai_feature_category) AS ai_event_count,
        count(DISTINCT distinct_id) FILTER (is_ai_event = 1) AS unique_ai_users,
        (20000 * ai_event_count + count(*)) // (2 * count(*)) * 0.01 AS share,
        0.4 * share + 3 * len(features) + 25.5 AS score
    FROM event_org_mapping
    WHERE activity_date >= DATE '2025-06-30' - 30
    GROUP BY org_id
    HAVING ai_event_count > 0
)
SELECT
    org_id,
    o.name AS org_name,
    current_arr AS arr,
    len(features) AS distinct_ai_features,
    ai_event_count,
    unique_ai_users,
    CAST(share AS DECIMAL(18, 2)) AS ai_tickets_pct,
    array_to_string(features, ', ') AS ai_features_used,
    1 AS is_ai_adopter,
    CAST(round(score, 1) AS DECIMAL(18, 1)) AS effective_adoption_score,
    CASE
        WHEN score >= 90 THEN 'Champion'
        WHEN score >= 70 THEN 'Adopter'
        WHEN score >= 50 THEN 'Growing'
        ELSE 'At-Risk'
    END AS adoption_tier,
    TIMESTAMP '2025-06-30 23:00:00' AS _loaded_at
FROM usage
LEFT JOIN account_per_org USING (org_id)
LEFT JOIN product_orgs o ON o.id = usage.org_id
