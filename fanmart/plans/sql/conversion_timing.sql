-- Conversion date, days to convert and last deposit date, each on its own.
WITH f AS (SELECT user_id, transaction_timestamp, token_code, quantity,
       CASE WHEN isnan(unit_price_chz) THEN NULL ELSE unit_price_chz END AS unit_price_chz
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY transaction_timestamp ASC NULLS LAST, id) AS rn
      FROM (SELECT DISTINCT id, transaction_timestamp, user_id, NULLIF(token_code, '') AS token_code, quantity, unit_price_chz
            FROM fact_transaction) x) y
WHERE rn = 1), d AS (SELECT user_id, max(transaction_timestamp) AS ld, bool_or(transaction_timestamp IS NULL) AS has_null
FROM fact_transaction WHERE transaction_type = 'D' GROUP BY user_id)
SELECT u.user_id, CAST(CAST(f.transaction_timestamp AS DATE) AS TIMESTAMP) AS conversion_date,
       CAST(trunc((epoch_us(f.transaction_timestamp) - epoch_us(r.registered_at)) / 86400000000.0) AS DOUBLE) AS days_to_convert,
       CASE WHEN d.has_null THEN NULL ELSE CAST(CAST(d.ld AS DATE) AS TIMESTAMP) END AS last_deposit_date
FROM stg_user u LEFT JOIN str_user_registration r ON r.user_id = u.user_id
LEFT JOIN f ON f.user_id = u.user_id LEFT JOIN d ON d.user_id = u.user_id
