SELECT category, sub_category, size, color, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units
FROM fact_products
GROUP BY category, sub_category, size, color
