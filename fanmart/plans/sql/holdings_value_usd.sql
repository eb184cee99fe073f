-- Value of every holding at the end of the ledger: balance x last traded CHZ price x CHZ rate at the end.
WITH b AS (SELECT user_id, token_code,
                  CAST(SUM(CASE WHEN transaction_type IN ('D', 'B') THEN coalesce(quantity, 0) ELSE -coalesce(quantity, 0) END) AS BIGINT) AS balance
           FROM (SELECT DISTINCT * FROM fact_transaction) t
           WHERE user_id IS NOT NULL AND token_code IS NOT NULL AND transaction_type IN ('D', 'B', 'S', 'W')
           GROUP BY user_id, token_code),
p AS (SELECT token_code, unit_price_chz AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY token_code ORDER BY transaction_timestamp DESC, id DESC) AS rn
        FROM fact_transaction
        WHERE transaction_type IN ('B', 'S') AND transaction_timestamp IS NOT NULL AND token_code IS NOT NULL
          AND NOT isnan(unit_price_chz) AND unit_price_chz > 0) x WHERE rn = 1),
e AS (SELECT max(transaction_timestamp) AS end_ts FROM fact_transaction),
r AS (SELECT usd_rate FROM (
        SELECT c.usd_rate, row_number() OVER (ORDER BY c.valid_from DESC, c.primary_key DESC) AS rn
        FROM dim_conversion_rate c, e
        WHERE c.token_code = 'CHZ' AND c.usd_rate IS NOT NULL AND NOT isnan(c.usd_rate)
          AND c.valid_from <= e.end_ts AND e.end_ts <= c.valid_to) z WHERE rn = 1)
SELECT b.user_id, b.token_code, b.balance,
       CASE WHEN b.token_code = 'CHZ' THEN 1.0 ELSE p.price END AS price_chz,
       b.balance * CASE WHEN b.token_code = 'CHZ' THEN 1.0 ELSE p.price END AS value_chz,
       b.balance * CASE WHEN b.token_code = 'CHZ' THEN 1.0 ELSE p.price END * (SELECT usd_rate FROM r) AS value_usd
FROM b LEFT JOIN p ON p.token_code = b.token_code
