-- Transactions breaking at least one validation rule, with the rules in order.
WITH t AS (SELECT DISTINCT * FROM fact_transaction),
c AS (SELECT id, list_filter([
        CASE WHEN transaction_timestamp IS NULL THEN 'null_timestamp' END,
        CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('D', 'B', 'S', 'W') THEN 'bad_type' END,
        CASE WHEN token_code IS NULL OR NOT regexp_full_match(token_code, '[A-Z]{2,10}') THEN 'bad_token' END,
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
        CASE WHEN unit_price_chz IS NULL OR isnan(unit_price_chz) OR unit_price_chz <= 0 THEN 'bad_price' END,
        CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM stg_user) THEN 'unknown_user' END], lambda x: x IS NOT NULL) AS reasons
      FROM t)
SELECT id, reasons FROM c WHERE len(reasons) > 0
