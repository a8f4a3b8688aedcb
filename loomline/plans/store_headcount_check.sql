SELECT s.store_id, s.number_of_employees AS declared, coalesce(r.roster, 0) AS roster,
       coalesce(r.roster, 0) - s.number_of_employees AS difference
FROM silver_stores s
LEFT JOIN (SELECT store_id, count(*) AS roster FROM silver_employees GROUP BY store_id) r ON s.store_id = r.store_id
