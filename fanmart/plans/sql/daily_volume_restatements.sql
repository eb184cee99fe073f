WITH trades AS (
  SELECT DISTINCT id, transaction_timestamp::DATE AS trade_date, coalesce(quantity, 0) AS quantity FROM fact_transaction
  WHERE transaction_type IN ('B', 'S') AND transaction_timestamp IS NOT NULL),
known AS (
  SELECT trades.*, (SELECT min(arrived_at) FROM ledger_arrival WHERE transaction_id = trades.id) AS arrived_at FROM trades)
SELECT trade_date, count(*) AS trades, sum(quantity)::BIGINT AS traded_quantity,
       count(*) FILTER (arrived_at <= trade_date + INTERVAL 1 DAY) AS trades_at_close,
       coalesce(sum(quantity) FILTER (arrived_at <= trade_date + INTERVAL 1 DAY), 0)::BIGINT AS quantity_at_close,
       max(arrived_at) AS last_arrival_at
FROM known GROUP BY trade_date
