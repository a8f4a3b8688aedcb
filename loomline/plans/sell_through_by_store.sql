WITH counts AS (
    SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS month
    FROM inventory_snapshots
    WHERE snapshot_date IS NOT NULL AND units_on_hand IS NOT NULL
      AND store_id IN (SELECT store_id FROM raw_stores) AND product_id IN (SELECT product_id FROM raw_products)),
month_end AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id, month ORDER BY snapshot_date DESC, units_on_hand DESC) = 1),
stock AS (
    SELECT m.store_id, m.month, p.category, p.sub_category, sum(m.units_on_hand) AS units_on_hand
    FROM month_end m JOIN silver_products p USING (product_id) GROUP BY ALL),
sold AS (
    SELECT f.store_id, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month, f.category, f.sub_category,
           sum(coalesce(f.quantity, 0)) AS units_sold
    FROM fact_products f WHERE f.transaction_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.store_id, k.store_id) AS store_id, coalesce(s.month, k.month) AS month,
       coalesce(s.category, k.category) AS category, coalesce(s.sub_category, k.sub_category) AS sub_category,
       CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold, CAST(units_on_hand AS BIGINT) AS units_on_hand,
       CASE WHEN coalesce(units_sold, 0) + units_on_hand > 0
            THEN coalesce(units_sold, 0)::DOUBLE / (coalesce(units_sold, 0) + units_on_hand)::DOUBLE END AS sell_through
FROM sold s FULL JOIN stock k
  ON s.store_id = k.store_id AND s.month = k.month
 AND s.category IS NOT DISTINCT FROM k.category AND s.sub_category IS NOT DISTINCT FROM k.sub_category
