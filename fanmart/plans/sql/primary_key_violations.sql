-- Key values that are null or repeated.
SELECT 'stg_user' AS table_name, CAST(user_id AS VARCHAR) AS key_value, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM stg_user GROUP BY ALL) x GROUP BY user_id HAVING user_id IS NULL OR sum(n) >= 2
UNION ALL
SELECT 'str_user_registration' AS table_name, CAST(user_id AS VARCHAR) AS key_value, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM str_user_registration GROUP BY ALL) x GROUP BY user_id HAVING user_id IS NULL OR sum(n) >= 2
UNION ALL
SELECT 'stg_user_kyc' AS table_name, CAST(id AS VARCHAR) AS key_value, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM stg_user_kyc GROUP BY ALL) x GROUP BY id HAVING id IS NULL OR sum(n) >= 2
UNION ALL
SELECT 'dim_country' AS table_name, CAST(primary_key AS VARCHAR) AS key_value, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM dim_country GROUP BY ALL) x GROUP BY primary_key HAVING primary_key IS NULL OR sum(n) >= 2
UNION ALL
SELECT 'fact_transaction' AS table_name, CAST(id AS VARCHAR) AS key_value, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM fact_transaction GROUP BY ALL) x GROUP BY id HAVING id IS NULL OR sum(n) >= 2
UNION ALL
SELECT 'dim_conversion_rate' AS table_name, CAST(primary_key AS VARCHAR) AS key_value, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM dim_conversion_rate GROUP BY ALL) x GROUP BY primary_key HAVING primary_key IS NULL OR sum(n) >= 2
