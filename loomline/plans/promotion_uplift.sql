WITH promotions AS (
    SELECT start_date, end_date, category, sub_category, max(discount) AS discount,
           start_date - CAST(end_date - start_date + 1 AS INTEGER) AS before_start
    FROM raw_discounts WHERE start_date <= end_date GROUP BY ALL),
sold AS (
    SELECT transaction_date, category, sub_category, sum(coalesce(quantity, 0)) AS units FROM fact_products GROUP BY ALL),
compared AS (
    SELECT p.start_date, p.end_date, p.category, p.sub_category, p.discount, p.before_start,
           CAST(coalesce(sum(s.units) FILTER (WHERE s.transaction_date >= p.start_date), 0) AS BIGINT) AS promo_units,
           CAST(coalesce(sum(s.units) FILTER (WHERE s.transaction_date < p.start_date), 0) AS BIGINT) AS before_units
    FROM promotions p LEFT JOIN sold s
      ON s.transaction_date BETWEEN p.before_start AND p.end_date
     AND (p.category IS NULL OR p.category = s.category)
     AND (p.sub_category IS NULL OR p.sub_category = s.sub_category)
    GROUP BY ALL)
SELECT start_date, end_date, category, sub_category, discount, promo_units, before_units,
       CASE WHEN before_units > 0 AND before_start >= (SELECT min(transaction_date) FROM fact_transactions)
            THEN promo_units / before_units::DOUBLE - 1 END AS uplift
FROM compared
