-- Each user's earliest transaction, null timestamps last; ties go to the smallest id.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY transaction_timestamp ASC NULLS LAST, id) AS rn
           FROM (SELECT DISTINCT id, transaction_timestamp, user_id, NULLIF(transaction_type, '') AS transaction_type,
                        NULLIF(token_code, '') AS token_code, quantity, unit_price_chz FROM fact_transaction) t)
SELECT user_id, id, transaction_timestamp, transaction_type, token_code, quantity, unit_price_chz FROM r WHERE rn = 1
