-- The verification record in force at each transaction.
SELECT id, user_id, transaction_timestamp, kyc_id, kyc_level FROM (SELECT t.id, t.user_id, t.transaction_timestamp, t.transaction_type, t.quantity, i.kyc_id, i.kyc_level
FROM (SELECT DISTINCT * FROM fact_transaction WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL) t
LEFT JOIN (SELECT kyc_id, user_id, kyc_level, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at, kyc_id) AS valid_to
FROM (SELECT id AS kyc_id, user_id, TRY_CAST(trim(kyc_level) AS INTEGER) AS kyc_level, updated_at
FROM stg_user_kyc WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) h) i ON i.user_id = t.user_id AND i.valid_from <= t.transaction_timestamp
      AND (i.valid_to IS NULL OR t.transaction_timestamp < i.valid_to)) x
