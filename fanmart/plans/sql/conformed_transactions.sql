-- The ledger once per id, '' and NaN as null.
SELECT * FROM (SELECT DISTINCT id, transaction_timestamp, user_id, NULLIF(transaction_type, '') AS transaction_type,
        NULLIF(token_code, '') AS token_code, quantity,
        CASE WHEN isnan(unit_price_chz) THEN NULL ELSE unit_price_chz END AS unit_price_chz
 FROM fact_transaction) t
