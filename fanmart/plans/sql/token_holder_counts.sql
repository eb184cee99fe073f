-- Accounts with positive and negative balance per token.
WITH b AS (SELECT user_id, token_code,
       CAST(SUM(CASE WHEN transaction_type IN ('D', 'B') THEN coalesce(quantity, 0)
                     ELSE -coalesce(quantity, 0) END) AS BIGINT) AS balance
FROM (SELECT DISTINCT * FROM fact_transaction) t
WHERE user_id IS NOT NULL AND token_code IS NOT NULL AND transaction_type IN ('D', 'B', 'S', 'W')
GROUP BY user_id, token_code)
SELECT token_code, count(*) FILTER (WHERE balance > 0) AS holders, count(*) FILTER (WHERE balance < 0) AS negative_holders,
       CAST(coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS BIGINT) AS total_positive_balance
FROM b GROUP BY token_code
