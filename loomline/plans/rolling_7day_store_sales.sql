WITH daily AS (
    SELECT store_id, currency, transaction_date, sum(CAST(line_total AS DECIMAL(18,6))) AS amount
    FROM fact_transactions WHERE transaction_date IS NOT NULL
    GROUP BY store_id, currency, transaction_date)
SELECT d.store_id, d.currency, d.transaction_date, round(d.amount, 2)::DOUBLE AS day_amount,
       (SELECT round(sum(w.amount), 2)::DOUBLE FROM daily w
         WHERE w.store_id IS NOT DISTINCT FROM d.store_id AND w.currency IS NOT DISTINCT FROM d.currency
           AND w.transaction_date BETWEEN d.transaction_date - 6 AND d.transaction_date) AS rolling_7d_amount
FROM daily d
