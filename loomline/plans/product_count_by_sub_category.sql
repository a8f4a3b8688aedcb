SELECT count(*) AS total_count, sub_category
FROM silver_products
GROUP BY sub_category
