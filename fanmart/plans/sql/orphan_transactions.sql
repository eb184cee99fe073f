-- Transactions with a null or unknown account.
SELECT DISTINCT id, user_id, CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM fact_transaction t WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM stg_user)
