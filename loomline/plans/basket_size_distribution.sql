SELECT transaction_type, basket_size, count(*) AS invoice_count
FROM (SELECT invoice_id, count(DISTINCT line) AS basket_size, min(transaction_type) AS transaction_type
      FROM fact_transactions WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
GROUP BY transaction_type, basket_size
