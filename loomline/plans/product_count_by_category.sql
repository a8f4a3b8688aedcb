SELECT count(*) AS total_count, category, sub_category
FROM silver_products
GROUP BY category, sub_category
ORDER BY category ASC NULLS FIRST, sub_category ASC NULLS FIRST
