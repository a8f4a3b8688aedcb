SELECT f.employee_id, e.store_id AS home_store_id, f.store_id AS sale_store_id,
       count(*) AS line_count, count(DISTINCT f.invoice_id) AS invoice_count
FROM fact_transactions f JOIN silver_employees e ON f.employee_id = e.employee_id
WHERE f.store_id <> e.store_id
GROUP BY f.employee_id, e.store_id, f.store_id
