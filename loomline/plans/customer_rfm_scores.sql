WITH rfm AS (
    SELECT customer_id, CAST(DATE '2025-07-01' - max(transaction_date) AS INTEGER) AS recency_days,
           count(DISTINCT invoice_id) AS frequency, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS monetary
    FROM fact_transactions WHERE transaction_date IS NOT NULL GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM rfm)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM rfm o WHERE o.recency_days > r.recency_days) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM rfm o WHERE o.frequency < r.frequency) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM rfm o WHERE o.monetary < r.monetary) / n.n) AS INTEGER) AS m_score
FROM rfm r, n
