-- Holdings that ever went below zero.
WITH rb AS (SELECT id, user_id, token_code, transaction_timestamp,
       CAST(SUM(CASE WHEN transaction_type IN ('D', 'B') THEN coalesce(quantity, 0) ELSE -coalesce(quantity, 0) END)
            OVER (PARTITION BY user_id, token_code ORDER BY transaction_timestamp, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_balance
FROM (SELECT DISTINCT * FROM fact_transaction) t
WHERE user_id IS NOT NULL AND token_code IS NOT NULL AND transaction_type IN ('D', 'B', 'S', 'W')
  AND transaction_timestamp IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, token_code ORDER BY transaction_timestamp DESC, id DESC) AS last_rn,
             row_number() OVER (PARTITION BY user_id, token_code ORDER BY running_balance < 0 DESC, transaction_timestamp, id) AS neg_rn
      FROM rb)
SELECT user_id, token_code,
       max(CASE WHEN neg_rn = 1 THEN transaction_timestamp END) AS first_negative_at,
       min(running_balance) AS lowest_balance,
       max(CASE WHEN last_rn = 1 THEN running_balance END) AS final_balance
FROM o GROUP BY user_id, token_code HAVING min(running_balance) < 0
