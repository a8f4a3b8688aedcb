WITH sales AS (
    SELECT DISTINCT customer_id, product_id, transaction_date AS sale_date
    FROM fact_transactions WHERE transaction_type = 'Sale' AND transaction_date IS NOT NULL),
returned AS (SELECT * FROM fact_transactions WHERE transaction_type = 'Return')
SELECT r.invoice_id, r.line, r.customer_id, r.product_id, r.store_id, r.transaction_date AS return_date, s.sale_date,
       CAST(r.transaction_date - s.sale_date AS INTEGER) AS days_to_return
FROM returned r ASOF LEFT JOIN sales s
  ON r.customer_id = s.customer_id AND r.product_id = s.product_id AND r.transaction_date >= s.sale_date
