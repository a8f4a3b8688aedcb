WITH monthly AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, country, currency, round(sum(CAST(line_total AS DECIMAL(18,6))), 2)::DOUBLE AS total_amount
    FROM fact_countries WHERE transaction_date IS NOT NULL
    GROUP BY 1, country, currency)
SELECT m.month, m.country, m.currency, m.total_amount, p.total_amount AS prior_amount,
       CASE WHEN p.total_amount IS NOT NULL AND p.total_amount <> 0
            THEN (m.total_amount - p.total_amount) / p.total_amount END AS growth
FROM monthly m
LEFT JOIN monthly p
  ON p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
 AND p.country IS NOT DISTINCT FROM m.country AND p.currency IS NOT DISTINCT FROM m.currency
