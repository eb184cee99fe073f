-- Each user's latest deposit; a null timestamp counts as the latest; ties go to the largest id.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY transaction_timestamp DESC NULLS FIRST, id DESC) AS rn
           FROM (SELECT DISTINCT * FROM fact_transaction) t WHERE transaction_type = 'D')
SELECT user_id, id, transaction_timestamp AS last_deposit_timestamp, token_code, quantity,
       CASE WHEN isnan(unit_price_chz) THEN NULL ELSE unit_price_chz END AS unit_price_chz
FROM r WHERE rn = 1
