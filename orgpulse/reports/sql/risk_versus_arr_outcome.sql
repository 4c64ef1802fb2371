-- uses: revenue_outcomes
SELECT
    retention_risk,
    count(*) AS org_count,
    count(*) FILTER (later_arr = 0) AS churned_orgs,
    count(*) FILTER (later_arr > 0 AND later_arr < arr) AS contracted_orgs,
    count(*) FILTER (later_arr > arr) AS expanded_orgs,
    sum(arr) AS arr_before,
    sum(later_arr) AS arr_after,
    arr_after / arr_before AS net_retention
FROM revenue_outcomes
GROUP BY retention_risk
