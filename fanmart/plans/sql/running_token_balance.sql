-- Balance right after each transaction, per user and token, in time order.
SELECT id, user_id, token_code, transaction_timestamp,
       CAST(SUM(CASE WHEN transaction_type IN ('D', 'B') THEN coalesce(quantity, 0) ELSE -coalesce(quantity, 0) END)
            OVER (PARTITION BY user_id, token_code ORDER BY transaction_timestamp, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_balance
FROM (SELECT DISTINCT * FROM fact_transaction) t
WHERE user_id IS NOT NULL AND token_code IS NOT NULL AND transaction_type IN ('D', 'B', 'S', 'W')
  AND transaction_timestamp IS NOT NULL
