-- Records lowering the level below the previous record's.
WITH h AS (SELECT *, lag(kyc_level) OVER (PARTITION BY user_id ORDER BY updated_at, kyc_id) AS previous_level FROM (SELECT id AS kyc_id, user_id, TRY_CAST(trim(kyc_level) AS INTEGER) AS kyc_level, updated_at
FROM stg_user_kyc WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) x)
SELECT kyc_id, user_id, updated_at, previous_level, kyc_level AS new_level FROM h
WHERE previous_level IS NOT NULL AND kyc_level IS NOT NULL AND kyc_level < previous_level
