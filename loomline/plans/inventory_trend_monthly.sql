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
    SELECT m.month, s.country, p.category, p.sub_category, count(*) AS counted_items,
           CAST(sum(m.units_on_hand) AS BIGINT) AS units_on_hand,
           count(*) FILTER (WHERE m.units_on_hand <= 0) AS out_of_stock_items
    FROM month_end m JOIN silver_products p USING (product_id) JOIN silver_stores s USING (store_id) GROUP BY ALL)
SELECT a.*, a.units_on_hand - b.units_on_hand AS units_change
FROM stock a LEFT JOIN stock b
  ON b.month = a.month - INTERVAL 1 MONTH AND a.country IS NOT DISTINCT FROM b.country
 AND a.category IS NOT DISTINCT FROM b.category AND a.sub_category IS NOT DISTINCT FROM b.sub_category
