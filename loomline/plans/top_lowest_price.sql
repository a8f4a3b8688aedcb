SELECT round(CAST(min(unit_price) AS DECIMAL(18,6)), 2)::DOUBLE AS lowest_price, sub_category, category
FROM fact_products
GROUP BY sub_category, category
ORDER BY lowest_price DESC NULLS LAST, sub_category ASC NULLS LAST, category ASC NULLS LAST
LIMIT 5
