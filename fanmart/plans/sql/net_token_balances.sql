-- Net holding per user and token.
SELECT user_id, token_code,
       CAST(SUM(CASE WHEN transaction_type IN ('D', 'B') THEN coalesce(quantity, 0)
                     ELSE -coalesce(quantity, 0) END) AS BIGINT) AS balance
FROM (SELECT DISTINCT * FROM fact_transaction) t
WHERE user_id IS NOT NULL AND token_code IS NOT NULL AND transaction_type IN ('D', 'B', 'S', 'W')
GROUP BY user_id, token_code
