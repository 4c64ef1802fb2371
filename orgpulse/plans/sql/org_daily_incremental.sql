-- uses: fct_org_daily_activity
SELECT * FROM fct_org_daily_activity
