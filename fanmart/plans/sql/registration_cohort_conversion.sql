-- Conversion per registration month.
WITH f AS (SELECT user_id, min(transaction_timestamp) AS ft FROM fact_transaction
           WHERE transaction_timestamp IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(date_trunc('month', r.registered_at) AS DATE) AS cohort_month, count(*) AS registered, count(f.ft) AS converted,
       count(*) FILTER (WHERE f.ft >= r.registered_at AND f.ft <= r.registered_at + INTERVAL 720 HOUR) AS converted_30d
FROM str_user_registration r LEFT JOIN f ON f.user_id = r.user_id
WHERE r.registered_at IS NOT NULL GROUP BY 1
