WITH per AS (
    SELECT f.product_id, p.category, CAST(sum(f.quantity) AS BIGINT) AS units, count(*) AS line_count
    FROM fact_transactions f JOIN silver_products p ON f.product_id = p.product_id
    GROUP BY f.product_id, p.category),
ranked AS (
    SELECT category, product_id, units, line_count,
           CAST(1 + (SELECT count(*) FROM per o WHERE o.category IS NOT DISTINCT FROM per.category
                                                 AND (o.units > per.units OR (per.units IS NULL AND o.units IS NOT NULL))) AS INTEGER) AS units_rank
    FROM per)
SELECT * FROM ranked WHERE units_rank <= 10
