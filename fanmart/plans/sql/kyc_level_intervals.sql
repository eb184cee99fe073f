-- Validity intervals of verification records.
SELECT kyc_id, user_id, kyc_level, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at, kyc_id) AS valid_to
FROM (SELECT id AS kyc_id, user_id, TRY_CAST(trim(kyc_level) AS INTEGER) AS kyc_level, updated_at
FROM stg_user_kyc WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) h
