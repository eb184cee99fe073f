-- Users per residence code and current level.
WITH k AS (SELECT user_id, CAST(trim(kyc_level) AS INTEGER) AS current_kyc, updated_at AS last_updated_at
FROM (SELECT user_id, NULLIF(kyc_level, '') AS kyc_level, updated_at,
             row_number() OVER (PARTITION BY user_id ORDER BY NULLIF(kyc_level, '') DESC NULLS FIRST,
                                updated_at DESC NULLS LAST) AS rn
      FROM stg_user_kyc) k
WHERE rn = 1)
SELECT NULLIF(u.residence_country_code, '') AS residence_country_code, k.current_kyc, count(*) AS users
FROM stg_user u LEFT JOIN k ON k.user_id = u.user_id GROUP BY 1, 2
