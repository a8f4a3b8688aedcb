SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id, product_id, customer_id, line
        ORDER BY date ASC NULLS LAST, size ASC NULLS LAST, color ASC NULLS LAST, unit_price ASC NULLS LAST,
                 quantity ASC NULLS LAST, date ASC NULLS LAST, discount ASC NULLS LAST, line_total ASC NULLS LAST,
                 store_id ASC NULLS LAST, employee_id ASC NULLS LAST, currency ASC NULLS LAST,
                 currency_symbol ASC NULLS LAST, sku ASC NULLS LAST, transaction_type ASC NULLS LAST,
                 payment_method ASC NULLS LAST, invoice_total ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM silver_lines)
WHERE rn = 1
