-- One row per (raw table, column): rows, NULLs, empty strings (text columns only), distinct values.
SELECT 'raw_stores' AS table_name, 'store_id' AS column_name, count(*) AS row_count, count(*) - count(store_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT store_id) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_stores' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, CAST(count(*) FILTER (WHERE country = '') AS BIGINT) AS empty_count, count(DISTINCT country) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_stores' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, CAST(count(*) FILTER (WHERE city = '') AS BIGINT) AS empty_count, count(DISTINCT city) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_stores' AS table_name, 'store_name' AS column_name, count(*) AS row_count, count(*) - count(store_name) AS null_count, CAST(count(*) FILTER (WHERE store_name = '') AS BIGINT) AS empty_count, count(DISTINCT store_name) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_stores' AS table_name, 'number_of_employees' AS column_name, count(*) AS row_count, count(*) - count(number_of_employees) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT number_of_employees) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_stores' AS table_name, 'zip_code' AS column_name, count(*) AS row_count, count(*) - count(zip_code) AS null_count, CAST(count(*) FILTER (WHERE zip_code = '') AS BIGINT) AS empty_count, count(DISTINCT zip_code) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_stores' AS table_name, 'latitude' AS column_name, count(*) AS row_count, count(*) - count(latitude) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT latitude) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_stores' AS table_name, 'longitude' AS column_name, count(*) AS row_count, count(*) - count(longitude) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT longitude) AS distinct_count FROM raw_stores
UNION ALL
SELECT 'raw_employees' AS table_name, 'employee_id' AS column_name, count(*) AS row_count, count(*) - count(employee_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT employee_id) AS distinct_count FROM raw_employees
UNION ALL
SELECT 'raw_employees' AS table_name, 'store_id' AS column_name, count(*) AS row_count, count(*) - count(store_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT store_id) AS distinct_count FROM raw_employees
UNION ALL
SELECT 'raw_employees' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, CAST(count(*) FILTER (WHERE name = '') AS BIGINT) AS empty_count, count(DISTINCT name) AS distinct_count FROM raw_employees
UNION ALL
SELECT 'raw_employees' AS table_name, 'position' AS column_name, count(*) AS row_count, count(*) - count(position) AS null_count, CAST(count(*) FILTER (WHERE position = '') AS BIGINT) AS empty_count, count(DISTINCT position) AS distinct_count FROM raw_employees
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT product_id) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) - count(category) AS null_count, CAST(count(*) FILTER (WHERE category = '') AS BIGINT) AS empty_count, count(DISTINCT category) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'sub_category' AS column_name, count(*) AS row_count, count(*) - count(sub_category) AS null_count, CAST(count(*) FILTER (WHERE sub_category = '') AS BIGINT) AS empty_count, count(DISTINCT sub_category) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'description_pt' AS column_name, count(*) AS row_count, count(*) - count(description_pt) AS null_count, CAST(count(*) FILTER (WHERE description_pt = '') AS BIGINT) AS empty_count, count(DISTINCT description_pt) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'description_de' AS column_name, count(*) AS row_count, count(*) - count(description_de) AS null_count, CAST(count(*) FILTER (WHERE description_de = '') AS BIGINT) AS empty_count, count(DISTINCT description_de) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'description_fr' AS column_name, count(*) AS row_count, count(*) - count(description_fr) AS null_count, CAST(count(*) FILTER (WHERE description_fr = '') AS BIGINT) AS empty_count, count(DISTINCT description_fr) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'description_es' AS column_name, count(*) AS row_count, count(*) - count(description_es) AS null_count, CAST(count(*) FILTER (WHERE description_es = '') AS BIGINT) AS empty_count, count(DISTINCT description_es) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'description_en' AS column_name, count(*) AS row_count, count(*) - count(description_en) AS null_count, CAST(count(*) FILTER (WHERE description_en = '') AS BIGINT) AS empty_count, count(DISTINCT description_en) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'description_zh' AS column_name, count(*) AS row_count, count(*) - count(description_zh) AS null_count, CAST(count(*) FILTER (WHERE description_zh = '') AS BIGINT) AS empty_count, count(DISTINCT description_zh) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'color' AS column_name, count(*) AS row_count, count(*) - count(color) AS null_count, CAST(count(*) FILTER (WHERE color = '') AS BIGINT) AS empty_count, count(DISTINCT color) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'sizes' AS column_name, count(*) AS row_count, count(*) - count(sizes) AS null_count, CAST(count(*) FILTER (WHERE sizes = '') AS BIGINT) AS empty_count, count(DISTINCT sizes) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'production_cost' AS column_name, count(*) AS row_count, count(*) - count(production_cost) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT production_cost) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT customer_id) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, CAST(count(*) FILTER (WHERE name = '') AS BIGINT) AS empty_count, count(DISTINCT name) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count, CAST(count(*) FILTER (WHERE email = '') AS BIGINT) AS empty_count, count(DISTINCT email) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'telephone' AS column_name, count(*) AS row_count, count(*) - count(telephone) AS null_count, CAST(count(*) FILTER (WHERE telephone = '') AS BIGINT) AS empty_count, count(DISTINCT telephone) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, CAST(count(*) FILTER (WHERE city = '') AS BIGINT) AS empty_count, count(DISTINCT city) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, CAST(count(*) FILTER (WHERE country = '') AS BIGINT) AS empty_count, count(DISTINCT country) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count, CAST(count(*) FILTER (WHERE gender = '') AS BIGINT) AS empty_count, count(DISTINCT gender) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'date_of_birth' AS column_name, count(*) AS row_count, count(*) - count(date_of_birth) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT date_of_birth) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'job_title' AS column_name, count(*) AS row_count, count(*) - count(job_title) AS null_count, CAST(count(*) FILTER (WHERE job_title = '') AS BIGINT) AS empty_count, count(DISTINCT job_title) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_transactions' AS table_name, 'invoice_id' AS column_name, count(*) AS row_count, count(*) - count(invoice_id) AS null_count, CAST(count(*) FILTER (WHERE invoice_id = '') AS BIGINT) AS empty_count, count(DISTINCT invoice_id) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'line' AS column_name, count(*) AS row_count, count(*) - count(line) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT line) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT customer_id) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT product_id) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'size' AS column_name, count(*) AS row_count, count(*) - count(size) AS null_count, CAST(count(*) FILTER (WHERE size = '') AS BIGINT) AS empty_count, count(DISTINCT size) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'color' AS column_name, count(*) AS row_count, count(*) - count(color) AS null_count, CAST(count(*) FILTER (WHERE color = '') AS BIGINT) AS empty_count, count(DISTINCT color) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'unit_price' AS column_name, count(*) AS row_count, count(*) - count(unit_price) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT unit_price) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT quantity) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'date' AS column_name, count(*) AS row_count, count(*) - count(date) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT date) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'discount' AS column_name, count(*) AS row_count, count(*) - count(discount) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT discount) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'line_total' AS column_name, count(*) AS row_count, count(*) - count(line_total) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT line_total) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'store_id' AS column_name, count(*) AS row_count, count(*) - count(store_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT store_id) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'employee_id' AS column_name, count(*) AS row_count, count(*) - count(employee_id) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT employee_id) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) - count(currency) AS null_count, CAST(count(*) FILTER (WHERE currency = '') AS BIGINT) AS empty_count, count(DISTINCT currency) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'currency_symbol' AS column_name, count(*) AS row_count, count(*) - count(currency_symbol) AS null_count, CAST(count(*) FILTER (WHERE currency_symbol = '') AS BIGINT) AS empty_count, count(DISTINCT currency_symbol) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'transaction_type' AS column_name, count(*) AS row_count, count(*) - count(transaction_type) AS null_count, CAST(count(*) FILTER (WHERE transaction_type = '') AS BIGINT) AS empty_count, count(DISTINCT transaction_type) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'payment_method' AS column_name, count(*) AS row_count, count(*) - count(payment_method) AS null_count, CAST(count(*) FILTER (WHERE payment_method = '') AS BIGINT) AS empty_count, count(DISTINCT payment_method) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'invoice_total' AS column_name, count(*) AS row_count, count(*) - count(invoice_total) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT invoice_total) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) - count(source_file) AS null_count, CAST(count(*) FILTER (WHERE source_file = '') AS BIGINT) AS empty_count, count(DISTINCT source_file) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'raw_discounts' AS table_name, 'start_date' AS column_name, count(*) AS row_count, count(*) - count(start_date) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT start_date) AS distinct_count FROM raw_discounts
UNION ALL
SELECT 'raw_discounts' AS table_name, 'end_date' AS column_name, count(*) AS row_count, count(*) - count(end_date) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT end_date) AS distinct_count FROM raw_discounts
UNION ALL
SELECT 'raw_discounts' AS table_name, 'discount' AS column_name, count(*) AS row_count, count(*) - count(discount) AS null_count, CAST(0 AS BIGINT) AS empty_count, count(DISTINCT discount) AS distinct_count FROM raw_discounts
UNION ALL
SELECT 'raw_discounts' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) - count(description) AS null_count, CAST(count(*) FILTER (WHERE description = '') AS BIGINT) AS empty_count, count(DISTINCT description) AS distinct_count FROM raw_discounts
UNION ALL
SELECT 'raw_discounts' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) - count(category) AS null_count, CAST(count(*) FILTER (WHERE category = '') AS BIGINT) AS empty_count, count(DISTINCT category) AS distinct_count FROM raw_discounts
UNION ALL
SELECT 'raw_discounts' AS table_name, 'sub_category' AS column_name, count(*) AS row_count, count(*) - count(sub_category) AS null_count, CAST(count(*) FILTER (WHERE sub_category = '') AS BIGINT) AS empty_count, count(DISTINCT sub_category) AS distinct_count FROM raw_discounts
