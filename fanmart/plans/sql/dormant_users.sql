-- Users inactive for 90 days or more before the ledger's end.
WITH e AS (SELECT max(transaction_timestamp) AS end_ts FROM fact_transaction),
l AS (SELECT user_id, max(transaction_timestamp) AS last_activity FROM fact_transaction
      WHERE transaction_timestamp IS NOT NULL AND user_id IN (SELECT user_id FROM stg_user) GROUP BY user_id)
SELECT * FROM (SELECT l.user_id, l.last_activity,
       CAST(trunc((epoch_us(e.end_ts) - epoch_us(l.last_activity)) / 86400000000.0) AS BIGINT) AS days_inactive FROM l, e) x
WHERE days_inactive >= 90
