WITH latest AS (
    SELECT store_id, product_id, snapshot_date, units_on_hand
    FROM inventory_snapshots
    WHERE snapshot_date <= DATE '2025-07-01' AND units_on_hand IS NOT NULL
      AND store_id IN (SELECT store_id FROM raw_stores) AND product_id IN (SELECT product_id FROM raw_products)
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC, units_on_hand DESC) = 1),
sold AS (
    SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_transactions WHERE transaction_date BETWEEN DATE '2025-04-02' AND DATE '2025-06-30' GROUP BY ALL)
SELECT l.*, coalesce(s.units, 0) AS units_sold,
       CASE WHEN s.units > 0 THEN l.units_on_hand * 90 / s.units::DOUBLE END AS cover_days
FROM latest l LEFT JOIN sold s USING (store_id, product_id)
