-- Anomalies of the conversion-rate table.
WITH g AS (SELECT * FROM dim_conversion_rate WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to)
SELECT primary_key, 'null_start' AS anomaly, token_code FROM dim_conversion_rate WHERE valid_from IS NULL
UNION ALL SELECT primary_key, 'open_ended', token_code FROM dim_conversion_rate WHERE valid_to IS NULL
UNION ALL SELECT primary_key, 'inverted', token_code FROM dim_conversion_rate WHERE valid_to < valid_from
UNION ALL SELECT primary_key, 'null_rate', token_code FROM dim_conversion_rate WHERE usd_rate IS NULL OR isnan(usd_rate)
UNION ALL SELECT a.primary_key, 'overlap', a.token_code FROM g a
  WHERE EXISTS (SELECT 1 FROM g b WHERE b.token_code = a.token_code AND b.primary_key <> a.primary_key
                AND greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to))
UNION ALL SELECT a.primary_key, 'gap_after', a.token_code FROM g a
  WHERE EXISTS (SELECT 1 FROM g b WHERE b.token_code = a.token_code AND b.valid_from > a.valid_to)
    AND NOT EXISTS (SELECT 1 FROM g b WHERE b.token_code = a.token_code AND b.valid_from <= a.valid_to AND a.valid_to < b.valid_to)
