-- uses: adoption_runs
SELECT DISTINCT ON (org_id) * FROM adoption_runs ORDER BY org_id, _loaded_at DESC
