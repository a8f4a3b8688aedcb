WITH per AS (
    SELECT store_id, employee_id, count(*) AS line_count, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
    FROM fact_transactions GROUP BY store_id, employee_id)
SELECT store_id, employee_id, line_count, total_amount,
       CAST(rank() OVER (PARTITION BY store_id ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM per
