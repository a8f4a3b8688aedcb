SELECT category, sub_category, count(*) AS line_count,
       count(*) FILTER (WHERE transaction_type = 'Return') AS return_lines,
       CAST(coalesce(-sum(quantity) FILTER (WHERE transaction_type = 'Return'), 0) AS BIGINT) AS returned_units,
       (count(*) FILTER (WHERE transaction_type = 'Return'))::DOUBLE / count(*) AS return_rate
FROM fact_products
GROUP BY category, sub_category
