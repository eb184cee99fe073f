-- Daily USD value of trading.
SELECT CAST(transaction_timestamp AS DATE) AS trade_date, count(*) AS trades, count(usd_value) AS priced_trades,
       sum(usd_value) AS usd_volume
FROM (SELECT t.*, r.primary_key AS rate_primary_key, r.usd_rate,
       t.quantity * t.price * r.usd_rate AS usd_value
FROM (SELECT DISTINCT id, transaction_timestamp, user_id, transaction_type, token_code, quantity,
             CASE WHEN isnan(unit_price_chz) THEN NULL ELSE unit_price_chz END AS price FROM fact_transaction) t
LEFT JOIN (SELECT * FROM (
    SELECT t2.id AS tid, r.*, row_number() OVER (PARTITION BY t2.id ORDER BY r.valid_from DESC, r.primary_key DESC) AS rn
    FROM (SELECT DISTINCT id, transaction_timestamp FROM fact_transaction) t2
    JOIN dim_conversion_rate r ON r.token_code = 'CHZ' AND r.usd_rate IS NOT NULL AND NOT isnan(r.usd_rate)
         AND r.valid_from <= t2.transaction_timestamp AND t2.transaction_timestamp <= r.valid_to) z WHERE rn = 1) r
  ON r.tid = t.id) v
WHERE transaction_type IN ('B', 'S') AND transaction_timestamp IS NOT NULL GROUP BY 1
