WITH usable AS (
  SELECT token_code, valid_from, primary_key, usd_rate, coalesce(valid_to, min(valid_from) OVER (
           PARTITION BY token_code ORDER BY valid_from RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING),
           TIMESTAMP '9999-12-31') AS valid_to
  FROM dim_conversion_rate
  WHERE token_code <> '' AND valid_from IS NOT NULL AND NOT isnan(usd_rate) AND (valid_to IS NULL OR valid_to > valid_from)),
bounds AS (
  SELECT token_code, valid_from AS instant FROM usable UNION SELECT token_code, valid_to FROM usable WHERE valid_to < TIMESTAMP '9999-12-31'),
chosen AS (
  SELECT bounds.token_code, instant, max(CASE WHEN primary_key IS NOT NULL THEN {'start': valid_from, 'key': primary_key, 'rate': usd_rate} END) AS source
  FROM bounds LEFT JOIN usable ON usable.token_code = bounds.token_code AND valid_from <= instant AND instant < valid_to GROUP BY ALL),
filled AS (
  SELECT token_code, instant, last_value(source IGNORE NULLS) OVER (PARTITION BY token_code ORDER BY instant) AS source FROM chosen),
changes AS (
  SELECT * FROM filled QUALIFY source IS DISTINCT FROM lag(source) OVER (PARTITION BY token_code ORDER BY instant))
SELECT token_code, instant AS valid_from, lead(instant) OVER (PARTITION BY token_code ORDER BY instant) AS valid_to,
       source.key AS rate_primary_key, source.rate AS usd_rate
FROM changes
