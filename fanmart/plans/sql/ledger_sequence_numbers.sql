-- Dense numbering by time (nulls last), then id.
SELECT id, row_number() OVER (ORDER BY transaction_timestamp ASC NULLS LAST, id) AS seq
FROM (SELECT DISTINCT id, transaction_timestamp FROM fact_transaction) t
