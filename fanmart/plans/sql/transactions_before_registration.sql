-- Transactions earlier than their user's registration.
SELECT DISTINCT t.id, t.user_id, t.transaction_timestamp, r.registered_at
FROM fact_transaction t JOIN str_user_registration r ON r.user_id = t.user_id
WHERE r.registered_at IS NOT NULL AND t.transaction_timestamp < r.registered_at
