-- Lifetime counts per account.
SELECT user_id, count(*) AS transactions, min(transaction_timestamp) AS first_at, max(transaction_timestamp) AS last_at,
       count(DISTINCT token_code) AS tokens,
       count(*) FILTER (WHERE transaction_type = 'D') AS deposits, count(*) FILTER (WHERE transaction_type = 'B') AS buys,
       count(*) FILTER (WHERE transaction_type = 'S') AS sells, count(*) FILTER (WHERE transaction_type = 'W') AS withdrawals
FROM (SELECT DISTINCT * FROM fact_transaction) t WHERE user_id IS NOT NULL GROUP BY user_id
