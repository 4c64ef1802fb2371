-- uses: stg_product_events
SELECT
    s.*,
    CASE
        WHEN _airbyte_extracted_at < TIMESTAMP '2025-06-28' THEN 1
        WHEN _airbyte_extracted_at < TIMESTAMP '2025-06-29' THEN 2
        WHEN _airbyte_extracted_at < TIMESTAMP '2025-06-30' THEN 3
        ELSE 4
    END AS load_no
FROM stg_product_events s
JOIN winning_deliveries USING (uuid)
