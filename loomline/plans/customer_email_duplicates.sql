WITH holders AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, customer_id
    FROM silver_customers)
SELECT email_norm, count(customer_id) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM holders
WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm
HAVING count(customer_id) >= 2
