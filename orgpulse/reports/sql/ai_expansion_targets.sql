-- uses: fct_customer_ai_adoption_30d
WITH paying AS (
    SELECT *, median(current_arr) OVER (PARTITION BY account_segment) AS segment_median_arr
    FROM account_per_org
    WHERE is_paying_customer
)
SELECT
    org_id, org_name, account_segment, arr, effective_adoption_score, adoption_tier,
    segment_median_arr,
    greatest(segment_median_arr - arr, 0) AS arr_headroom
FROM fct_customer_ai_adoption_30d
JOIN paying USING (org_id)
WHERE adoption_tier IN ('Champion', 'Adopter')
