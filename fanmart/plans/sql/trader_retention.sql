WITH trades AS (
  SELECT DISTINCT user_id, date_trunc('month', transaction_timestamp)::DATE AS month FROM fact_transaction
  WHERE transaction_type IN ('B', 'S') AND user_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM trades GROUP BY user_id),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM trades)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(cohorts.user_id) AS cohort_size, count(trades.user_id) AS active_traders
FROM cohorts JOIN months ON month >= cohort_month LEFT JOIN trades USING (user_id, month)
GROUP BY cohort_month, month
