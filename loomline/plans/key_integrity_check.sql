WITH
d_s AS (SELECT store_id AS v, count(*) AS c FROM raw_stores WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d_e AS (SELECT employee_id AS v, count(*) AS c FROM raw_employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d_p AS (SELECT product_id AS v, count(*) AS c FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d_c AS (SELECT customer_id AS v, count(*) AS c FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
o_es AS (SELECT store_id AS v, count(*) AS c FROM raw_employees WHERE store_id IS NOT NULL
         AND store_id NOT IN (SELECT store_id FROM raw_stores WHERE store_id IS NOT NULL) GROUP BY 1),
o_ts AS (SELECT store_id AS v, count(*) AS c FROM raw_transactions WHERE store_id IS NOT NULL
         AND store_id NOT IN (SELECT store_id FROM raw_stores WHERE store_id IS NOT NULL) GROUP BY 1),
o_te AS (SELECT employee_id AS v, count(*) AS c FROM raw_transactions WHERE employee_id IS NOT NULL
         AND employee_id NOT IN (SELECT employee_id FROM raw_employees WHERE employee_id IS NOT NULL) GROUP BY 1),
o_tp AS (SELECT product_id AS v, count(*) AS c FROM raw_transactions WHERE product_id IS NOT NULL
         AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) GROUP BY 1),
o_tc AS (SELECT customer_id AS v, count(*) AS c FROM raw_transactions WHERE customer_id IS NOT NULL
         AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) GROUP BY 1)
SELECT 'raw_stores' AS table_name, 'store_id' AS column_name, 'duplicate' AS "check", count(*) AS violations, CAST(coalesce(sum(c), 0) AS BIGINT) AS rows FROM d_s
UNION ALL SELECT 'raw_employees', 'employee_id', 'duplicate', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM d_e
UNION ALL SELECT 'raw_products', 'product_id', 'duplicate', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM d_p
UNION ALL SELECT 'raw_customers', 'customer_id', 'duplicate', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM d_c
UNION ALL SELECT 'raw_employees', 'store_id', 'orphan', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM o_es
UNION ALL SELECT 'raw_transactions', 'store_id', 'orphan', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM o_ts
UNION ALL SELECT 'raw_transactions', 'employee_id', 'orphan', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM o_te
UNION ALL SELECT 'raw_transactions', 'product_id', 'orphan', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM o_tp
UNION ALL SELECT 'raw_transactions', 'customer_id', 'orphan', count(*), CAST(coalesce(sum(c), 0) AS BIGINT) FROM o_tc
