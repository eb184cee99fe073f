-- Level of each user's most recent record.
WITH h AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, kyc_id DESC) AS rn FROM (SELECT id AS kyc_id, user_id, TRY_CAST(trim(kyc_level) AS INTEGER) AS kyc_level, updated_at
FROM stg_user_kyc WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) x)
SELECT user_id, kyc_id, updated_at, kyc_level FROM h WHERE rn = 1
