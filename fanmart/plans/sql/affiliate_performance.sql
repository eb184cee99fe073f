-- Sign-ups, converted users, depositors and deposit value per affiliate.
WITH r AS (SELECT user_id, NULLIF(affiliate_key, '') AS affiliate_key FROM str_user_registration),
d AS (SELECT user_id, sum(quantity * CASE WHEN isnan(unit_price_chz) THEN NULL ELSE unit_price_chz END) AS v
      FROM (SELECT DISTINCT * FROM fact_transaction WHERE transaction_type = 'D') x GROUP BY user_id)
SELECT r.affiliate_key, count(*) AS users,
       count(*) FILTER (WHERE r.user_id IN (SELECT user_id FROM fact_transaction WHERE user_id IS NOT NULL)) AS converted,
       count(d.user_id) AS depositors, sum(d.v) AS deposit_value_chz
FROM r LEFT JOIN d ON d.user_id = r.user_id GROUP BY 1
