SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM silver_customers
UNION ALL SELECT 'dim_employees', count(*), count(*) > 0 FROM dim_employees
UNION ALL SELECT 'dim_products', count(*), count(*) > 0 FROM silver_products
UNION ALL SELECT 'dim_stores', count(*), count(*) > 0 FROM silver_stores
UNION ALL SELECT 'fact_transactions', count(*), count(*) > 0 FROM fact_transactions
