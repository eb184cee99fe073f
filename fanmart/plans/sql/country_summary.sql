-- Users, verified users and traders per residence country name.
WITH k AS (SELECT user_id, CAST(trim(kyc_level) AS INTEGER) AS current_kyc, updated_at AS last_updated_at
FROM (SELECT user_id, NULLIF(kyc_level, '') AS kyc_level, updated_at,
             row_number() OVER (PARTITION BY user_id ORDER BY NULLIF(kyc_level, '') DESC NULLS FIRST,
                                updated_at DESC NULLS LAST) AS rn
      FROM stg_user_kyc) k
WHERE rn = 1),
p AS (SELECT u.user_id, c.country_name FROM stg_user u
      LEFT JOIN dim_country c ON c.country_code = u.residence_country_code AND c.country_code <> '')
SELECT p.country_name, count(DISTINCT p.user_id) AS users,
       count(DISTINCT p.user_id) FILTER (WHERE k.current_kyc >= 1) AS verified_users,
       count(DISTINCT p.user_id) FILTER (WHERE p.user_id IN (SELECT user_id FROM fact_transaction WHERE transaction_type IN ('B', 'S') AND user_id IS NOT NULL)) AS traders
FROM p LEFT JOIN k ON k.user_id = p.user_id GROUP BY 1
