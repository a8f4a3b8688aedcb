SELECT count(*) AS total_count FROM silver_products
