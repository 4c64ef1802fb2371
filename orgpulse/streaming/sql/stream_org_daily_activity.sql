-- uses: daily_measures
SELECT * FROM daily_measures
