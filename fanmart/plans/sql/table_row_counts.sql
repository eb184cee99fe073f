-- Rows of each raw table.
SELECT 'stg_user' AS table_name, count(*) AS row_count FROM stg_user
UNION ALL SELECT 'str_user_registration', count(*) FROM str_user_registration
UNION ALL SELECT 'stg_user_kyc', count(*) FROM stg_user_kyc
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'fact_transaction', count(*) FROM fact_transaction
UNION ALL SELECT 'dim_conversion_rate', count(*) FROM dim_conversion_rate
