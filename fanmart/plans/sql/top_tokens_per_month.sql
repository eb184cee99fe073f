-- Each month's three most traded tokens, ties kept.
WITH p AS (SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month, token_code, CAST(sum(quantity) AS BIGINT) AS traded_quantity
           FROM (SELECT DISTINCT * FROM fact_transaction) t
           WHERE transaction_type IN ('B', 'S') AND transaction_timestamp IS NOT NULL AND token_code IS NOT NULL AND quantity IS NOT NULL
           GROUP BY 1, 2)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY month ORDER BY traded_quantity DESC) AS rank FROM p) x WHERE rank <= 3
