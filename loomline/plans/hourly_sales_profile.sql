SELECT s.country, CAST(isodow(timezone('UTC', r.date)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', r.date)) AS INTEGER) AS hour, count(*) AS line_count, round(sum(CAST(r.line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
FROM referenced_lines r
JOIN silver_stores s ON r.store_id = s.store_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2, 3
