-- The silver and gold models as DuckDB common table expressions over the raw
-- feeds (views raw_stores, raw_employees, raw_products, raw_customers,
-- raw_transactions, raw_discounts).  Each report's reference SQL is appended
-- to this prefix.  Survivors of a repeated id are chosen as the Spark models
-- choose them: the remaining columns in order, ascending, NULLs last.
WITH
silver_stores AS (
    SELECT
        store_id,
        CASE country WHEN '中国' THEN 'China' WHEN 'España' THEN 'Spain' ELSE country END AS country,
        CASE city
            WHEN '上海' THEN 'Shanghai' WHEN '北京' THEN 'Beijing' WHEN '广州' THEN 'Guangzhou'
            WHEN '深圳' THEN 'Shenzhen' WHEN '重庆' THEN 'Chongqing' ELSE city END AS city,
        CASE store_name
            WHEN 'Store 上海' THEN 'Store Shanghai' WHEN 'Store 北京' THEN 'Store Beijing'
            WHEN 'Store 广州' THEN 'Store Guangzhou' WHEN 'Store 深圳' THEN 'Store Shenzhen'
            WHEN 'Store 重庆' THEN 'Store Chongqing' ELSE store_name END AS store_name,
        number_of_employees, zip_code, latitude, longitude
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY store_id
            ORDER BY country ASC NULLS LAST, city ASC NULLS LAST, store_name ASC NULLS LAST,
                     number_of_employees ASC NULLS LAST, zip_code ASC NULLS LAST,
                     latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
        FROM raw_stores)
    WHERE rn = 1
),
silver_employees AS (
    SELECT employee_id, store_id, name, position
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY employee_id
            ORDER BY store_id ASC NULLS LAST, name ASC NULLS LAST, position ASC NULLS LAST) AS rn
        FROM raw_employees)
    WHERE rn = 1
),
silver_products AS (
    SELECT product_id, category, sub_category, description_en,
           coalesce(color, 'N/A') AS color, coalesce(sizes, 'N/A') AS sizes, production_cost
    FROM (
        SELECT product_id, category, sub_category, description_en, color, sizes, production_cost,
               row_number() OVER (
                   PARTITION BY product_id
                   ORDER BY category ASC NULLS LAST, sub_category ASC NULLS LAST,
                            description_en ASC NULLS LAST, color ASC NULLS LAST, sizes ASC NULLS LAST,
                            production_cost ASC NULLS LAST) AS rn
        FROM raw_products)
    WHERE rn = 1
),
silver_customers AS (
    SELECT
        customer_id, name, email, telephone,
        CASE city
            WHEN '上海' THEN 'Shanghai' WHEN '北京' THEN 'Beijing' WHEN '广州' THEN 'Guangzhou'
            WHEN '深圳' THEN 'Shenzhen' WHEN '重庆' THEN 'Chongqing' ELSE city END AS city,
        CASE country WHEN '中国' THEN 'China' WHEN 'España' THEN 'Spain' ELSE country END AS country,
        CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'N/A' END AS gender,
        date_of_birth,
        coalesce(job_title, 'N/A') AS job_title
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY name ASC NULLS LAST, email ASC NULLS LAST, telephone ASC NULLS LAST,
                     city ASC NULLS LAST, country ASC NULLS LAST, gender ASC NULLS LAST,
                     date_of_birth ASC NULLS LAST, job_title ASC NULLS LAST) AS rn
        FROM raw_customers)
    WHERE rn = 1
),
silver_lines AS (
    SELECT
        t.invoice_id, t.line, t.customer_id, t.product_id,
        coalesce(t.size, 'N/A') AS size, coalesce(t.color, 'N/A') AS color,
        t.unit_price, t.quantity, t.date, t.discount, t.line_total, t.store_id, t.employee_id,
        t.currency, t.currency_symbol,
        substr(upper(coalesce(p.category, 'XX')), 1, 2) || substr(upper(coalesce(p.sub_category, 'XX')), 1, 2)
            || CAST(t.product_id AS VARCHAR) AS sku,
        t.transaction_type, t.payment_method, t.invoice_total, t.source_file
    FROM raw_transactions t
    JOIN raw_products p ON t.product_id = p.product_id
),
dim_employees AS (
    SELECT e.employee_id, e.name, e.position, s.city, s.country
    FROM silver_employees e
    JOIN silver_stores s ON e.store_id = s.store_id
),
referenced_lines AS (
    SELECT *, CAST(timezone('UTC', date) AS DATE) AS transaction_date
    FROM silver_lines
    WHERE product_id IN (SELECT product_id FROM silver_products)
      AND store_id IN (SELECT store_id FROM silver_stores)
      AND employee_id IN (SELECT employee_id FROM dim_employees)
      AND customer_id IN (SELECT customer_id FROM silver_customers)
),
fact_transactions AS (
    SELECT invoice_id, line, customer_id, product_id, size, color, unit_price, quantity, transaction_date,
           discount, line_total, store_id, employee_id, currency, currency_symbol, sku, transaction_type,
           payment_method, invoice_total
    FROM referenced_lines
),
fact_products AS (
    SELECT f.*, p.category, p.sub_category, p.production_cost
    FROM fact_transactions f
    JOIN silver_products p ON f.product_id = p.product_id
),
fact_countries AS (
    SELECT f.*, s.country
    FROM fact_transactions f
    JOIN silver_stores s ON f.store_id = s.store_id
)
