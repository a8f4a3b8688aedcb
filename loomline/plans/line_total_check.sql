WITH judged AS (
    SELECT invoice_id, line, unit_price, quantity, discount, line_total,
           round(CAST(unit_price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                 * (1 - CAST(discount AS DECIMAL(18,6))), 2) AS expected
    FROM raw_transactions
    WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AND line_total IS NOT NULL)
SELECT invoice_id, line, unit_price, quantity, discount, line_total, expected::DOUBLE AS expected_total,
       (CAST(line_total AS DECIMAL(18,6)) - expected)::DOUBLE AS difference
FROM judged
WHERE abs(CAST(line_total AS DECIMAL(18,6)) - expected) > 0.01
