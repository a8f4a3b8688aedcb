WITH rates AS (
    SELECT currency, rate_date, max(rate_to_reporting_currency) AS rate
    FROM exchange_rates
    WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND rate_to_reporting_currency IS NOT NULL GROUP BY ALL)
SELECT f.transaction_date, count(*) AS line_count, count(*) FILTER (WHERE r.rate IS NULL) AS unconverted_lines,
       round(sum(CAST(f.line_total AS DECIMAL(18,6)) * CAST(r.rate AS DECIMAL(12,6))), 2)::DOUBLE AS total_amount
FROM fact_transactions f ASOF LEFT JOIN rates r ON f.currency = r.currency AND f.transaction_date >= r.rate_date
GROUP BY f.transaction_date
