WITH sent AS (
    SELECT DISTINCT store_id, CAST(date AS DATE) AS day
    FROM raw_transactions WHERE date IS NOT NULL AND store_id IN (SELECT store_id FROM raw_stores)),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sent),
missing AS (
    SELECT s.store_id, c.day,
           c.day - CAST(row_number() OVER (PARTITION BY s.store_id ORDER BY c.day) AS INTEGER) AS run
    FROM silver_stores s CROSS JOIN calendar c
    WHERE s.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sent t WHERE t.store_id = s.store_id AND t.day = c.day))
SELECT store_id, min(day) AS first_missing_date, max(day) AS last_missing_date, CAST(count(*) AS INTEGER) AS missing_days
FROM missing GROUP BY store_id, run
