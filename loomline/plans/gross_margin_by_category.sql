SELECT category, sub_category, currency, count(*) AS costed_lines,
       round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS revenue,
       round(sum(CAST(production_cost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))), 2)::DOUBLE AS cost,
       round(sum(CAST(line_total AS DECIMAL(18,6)))
             - sum(CAST(production_cost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))), 2)::DOUBLE AS margin
FROM fact_products
WHERE production_cost IS NOT NULL AND line_total IS NOT NULL
GROUP BY category, sub_category, currency
