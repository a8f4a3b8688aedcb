WITH rates AS (
    SELECT start_date, end_date, category, sub_category, max(discount) AS discount
    FROM raw_discounts GROUP BY start_date, end_date, category, sub_category),
dim_discounts AS (
    SELECT sha256(concat_ws(',',
        CASE WHEN start_date IS NULL THEN '~' ELSE length(CAST(start_date AS VARCHAR)) || ':' || CAST(start_date AS VARCHAR) END,
        CASE WHEN end_date IS NULL THEN '~' ELSE length(CAST(end_date AS VARCHAR)) || ':' || CAST(end_date AS VARCHAR) END,
        CASE WHEN category IS NULL THEN '~' ELSE length(category) || ':' || category END,
        CASE WHEN sub_category IS NULL THEN '~' ELSE length(sub_category) || ':' || sub_category END)) AS discount_key,
           r.start_date, r.end_date, r.discount,
           (SELECT max(d.description) FROM raw_discounts d
             WHERE d.start_date IS NOT DISTINCT FROM r.start_date AND d.end_date IS NOT DISTINCT FROM r.end_date
               AND d.category IS NOT DISTINCT FROM r.category AND d.sub_category IS NOT DISTINCT FROM r.sub_category
               AND d.discount IS NOT DISTINCT FROM r.discount) AS description,
           r.category, r.sub_category
    FROM rates r)
SELECT * FROM dim_discounts
