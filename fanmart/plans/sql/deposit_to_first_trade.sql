-- Time from first deposit to the first trade at or after it.
WITH t AS (SELECT * FROM fact_transaction WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
d AS (SELECT user_id, min(transaction_timestamp) AS first_deposit_at FROM t WHERE transaction_type = 'D' GROUP BY user_id),
f AS (SELECT d.user_id, min(t.transaction_timestamp) AS first_trade_at FROM d JOIN t ON t.user_id = d.user_id
      WHERE t.transaction_type IN ('B', 'S') AND t.transaction_timestamp >= d.first_deposit_at GROUP BY d.user_id)
SELECT d.user_id, d.first_deposit_at, f.first_trade_at,
       (epoch_us(f.first_trade_at) - epoch_us(d.first_deposit_at)) / 3600000000.0 AS hours_to_first_trade
FROM d LEFT JOIN f ON d.user_id = f.user_id
