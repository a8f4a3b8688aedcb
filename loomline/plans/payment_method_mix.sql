WITH by_method AS (
    SELECT country, payment_method, count(DISTINCT invoice_id) AS invoice_count
    FROM fact_countries GROUP BY country, payment_method),
by_country AS (
    SELECT country, count(DISTINCT invoice_id) AS n FROM fact_countries GROUP BY country)
SELECT m.country, m.payment_method, m.invoice_count,
       CASE WHEN c.n > 0 THEN m.invoice_count::DOUBLE / c.n END AS share
FROM by_method m JOIN by_country c ON m.country IS NOT DISTINCT FROM c.country
