SELECT category, sub_category, count(*) AS line_count,
       count(*) FILTER (WHERE discount > 0) AS discounted_lines,
       (count(*) FILTER (WHERE discount > 0))::DOUBLE / count(*) AS discounted_share,
       avg(discount) FILTER (WHERE discount > 0) AS avg_discount
FROM fact_products
GROUP BY category, sub_category
