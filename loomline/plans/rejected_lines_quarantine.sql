WITH flagged AS (
    SELECT r.*,
           NOT EXISTS (SELECT 1 FROM raw_products d WHERE d.product_id = r.product_id) AS unknown_product,
           NOT EXISTS (SELECT 1 FROM dim_employees d WHERE d.employee_id = r.employee_id) AS unknown_employee,
           NOT EXISTS (SELECT 1 FROM raw_stores d WHERE d.store_id = r.store_id) AS unknown_store,
           NOT EXISTS (SELECT 1 FROM raw_customers d WHERE d.customer_id = r.customer_id) AS unknown_customer
    FROM raw_transactions r)
SELECT * FROM flagged WHERE unknown_product OR unknown_employee OR unknown_store OR unknown_customer
