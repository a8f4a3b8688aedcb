SELECT invoice_id, line, product_id, source_file, count(*) AS copies
FROM raw_transactions
GROUP BY invoice_id, line, customer_id, product_id, size, color, unit_price, quantity, date, discount, line_total, store_id, employee_id, currency, currency_symbol, transaction_type, payment_method, invoice_total, source_file
HAVING count(*) > 1
