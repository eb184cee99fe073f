-- Rate intervals containing each user's first transaction.
WITH f AS (SELECT user_id, transaction_timestamp, token_code, quantity,
       CASE WHEN isnan(unit_price_chz) THEN NULL ELSE unit_price_chz END AS unit_price_chz
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY transaction_timestamp ASC NULLS LAST, id) AS rn
      FROM (SELECT DISTINCT id, transaction_timestamp, user_id, NULLIF(token_code, '') AS token_code, quantity, unit_price_chz
            FROM fact_transaction) x) y
WHERE rn = 1)
SELECT f.user_id, f.transaction_timestamp AS first_transaction_timestamp, count(r.primary_key) AS matching_rates
FROM f LEFT JOIN dim_conversion_rate r ON r.valid_from <= f.transaction_timestamp AND f.transaction_timestamp <= r.valid_to
GROUP BY 1, 2
