-- uses: stg_product_events
SELECT * FROM stg_product_events
