-- Daily activity per token and type.
SELECT CAST(transaction_timestamp AS DATE) AS activity_date, token_code, transaction_type,
       count(*) AS transactions, count(DISTINCT user_id) AS users, CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT DISTINCT id, transaction_timestamp, user_id, NULLIF(transaction_type, '') AS transaction_type,
        NULLIF(token_code, '') AS token_code, quantity,
        CASE WHEN isnan(unit_price_chz) THEN NULL ELSE unit_price_chz END AS unit_price_chz
 FROM fact_transaction) t WHERE transaction_timestamp IS NOT NULL
GROUP BY 1, 2, 3
