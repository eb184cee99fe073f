-- Active and first-time traders per month.
WITH t AS (SELECT DISTINCT user_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month FROM fact_transaction
           WHERE transaction_type IN ('B', 'S') AND user_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
f AS (SELECT user_id, min(month) AS fm FROM t GROUP BY user_id)
SELECT t.month, count(*) AS active_traders, count(*) FILTER (WHERE f.fm = t.month) AS new_traders
FROM t JOIN f ON f.user_id = t.user_id GROUP BY 1
