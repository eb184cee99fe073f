-- The user dimension.
WITH k AS (SELECT user_id, CAST(trim(kyc_level) AS INTEGER) AS current_kyc, updated_at AS last_updated_at
FROM (SELECT user_id, NULLIF(kyc_level, '') AS kyc_level, updated_at,
             row_number() OVER (PARTITION BY user_id ORDER BY NULLIF(kyc_level, '') DESC NULLS FIRST,
                                updated_at DESC NULLS LAST) AS rn
      FROM stg_user_kyc) k
WHERE rn = 1)
SELECT u.user_id, NULLIF(u.username, '') AS username, NULLIF(u.residence_country_code, '') AS residence_country_code,
       r.registered_at AS registration_date, NULLIF(u.favorite_fan_token, '') AS favorite_club, k.current_kyc,
       NULLIF(r.affiliate_key, '') AS registration_affiliate, k.last_updated_at
FROM stg_user u
LEFT JOIN str_user_registration r ON r.user_id = u.user_id
LEFT JOIN k ON k.user_id = u.user_id
