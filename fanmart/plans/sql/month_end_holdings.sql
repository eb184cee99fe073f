WITH counted AS (
  SELECT DISTINCT id, user_id, token_code, transaction_timestamp AS instant, if(isnan(unit_price_chz), NULL, unit_price_chz) AS price,
         if(transaction_type IN ('D', 'B'), 1, -1) * coalesce(quantity, 0) AS moved
  FROM fact_transaction
  WHERE transaction_type IN ('D', 'B', 'S', 'W') AND user_id IS NOT NULL AND token_code IS NOT NULL AND transaction_timestamp IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(instant)), max(instant), INTERVAL 1 MONTH))::TIMESTAMP AS month FROM counted),
balances AS (
  SELECT month, token_code, user_id, sum(moved) AS balance, max((instant, id, price)) FILTER (price > 0) AS last_priced
  FROM months JOIN counted ON instant < month + INTERVAL 1 MONTH GROUP BY ALL),
totals AS (
  SELECT month, token_code, count(*) FILTER (balance > 0) AS holders, coalesce(sum(balance) FILTER (balance > 0), 0)::BIGINT AS held_quantity,
         max(last_priced)[3] AS price_chz
  FROM balances GROUP BY ALL)
SELECT month::DATE AS month, token_code, holders, held_quantity, price_chz,
       held_quantity * price_chz * (
         SELECT arg_max(usd_rate, (valid_from, primary_key)) FROM dim_conversion_rate
         WHERE token_code = 'CHZ' AND NOT isnan(usd_rate) AND valid_from <= month + INTERVAL 1 MONTH AND month + INTERVAL 1 MONTH <= valid_to
       ) AS value_usd
FROM totals
