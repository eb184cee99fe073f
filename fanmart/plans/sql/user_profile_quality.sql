-- Profile flags per user.
SELECT u.user_id,
       u.user_id IN (SELECT user_id FROM str_user_registration) AS has_registration,
       u.user_id IN (SELECT user_id FROM stg_user_kyc WHERE user_id IS NOT NULL) AS has_kyc,
       coalesce(u.residence_country_code IN (SELECT country_code FROM dim_country WHERE country_code IS NOT NULL AND country_code <> ''), false) AS country_known,
       coalesce(u.favorite_fan_token IN (SELECT token_code FROM fact_transaction WHERE token_code IS NOT NULL AND token_code <> ''), false) AS favorite_traded,
       u.username IS NULL OR regexp_full_match(u.username, '\s*') AS username_blank
FROM stg_user u
