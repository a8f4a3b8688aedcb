WITH per AS (SELECT product_id, count(*) AS lines FROM fact_transactions GROUP BY product_id),
n AS (SELECT count(*) AS n FROM fact_transactions)
SELECT product_id, lines::DOUBLE AS approx_lines
FROM per, n
WHERE lines >= 0.001 * n.n
