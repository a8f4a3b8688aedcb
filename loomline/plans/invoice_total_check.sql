WITH d AS (SELECT DISTINCT * FROM raw_transactions WHERE invoice_id IS NOT NULL),
sums AS (SELECT invoice_id, sum(CAST(line_total AS DECIMAL(18,6))) AS computed, count(*) AS line_count
         FROM d GROUP BY invoice_id),
stated AS (SELECT DISTINCT invoice_id, invoice_total FROM d WHERE invoice_total IS NOT NULL)
SELECT s.invoice_id, s.invoice_total, round(m.computed, 2)::DOUBLE AS computed_total, m.line_count
FROM stated s JOIN sums m ON s.invoice_id = m.invoice_id
WHERE abs(CAST(s.invoice_total AS DECIMAL(18,6)) - m.computed) > 0.01
