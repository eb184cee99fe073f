-- Per token and day: trades, quantity and volume-weighted average price in CHZ and USD.
WITH t AS (SELECT DISTINCT id, transaction_timestamp, token_code, quantity, unit_price_chz AS price FROM fact_transaction
           WHERE transaction_type IN ('B', 'S') AND transaction_timestamp IS NOT NULL AND token_code IS NOT NULL
             AND quantity > 0 AND NOT isnan(unit_price_chz) AND unit_price_chz > 0),
r AS (SELECT tid, usd_rate FROM (
        SELECT t.id AS tid, c.usd_rate, row_number() OVER (PARTITION BY t.id ORDER BY c.valid_from DESC, c.primary_key DESC) AS rn
        FROM t JOIN dim_conversion_rate c ON c.token_code = 'CHZ' AND c.usd_rate IS NOT NULL AND NOT isnan(c.usd_rate)
             AND c.valid_from <= t.transaction_timestamp AND t.transaction_timestamp <= c.valid_to) z WHERE rn = 1)
SELECT CAST(t.transaction_timestamp AS DATE) AS trade_date, t.token_code, count(*) AS trades,
       CAST(sum(t.quantity) AS BIGINT) AS quantity, sum(t.quantity * t.price) / sum(t.quantity) AS vwap_chz,
       CAST(coalesce(sum(t.quantity) FILTER (WHERE r.usd_rate IS NOT NULL), 0) AS BIGINT) AS priced_quantity,
       sum(t.quantity * t.price * r.usd_rate) / sum(t.quantity) FILTER (WHERE r.usd_rate IS NOT NULL) AS vwap_usd
FROM t LEFT JOIN r ON r.tid = t.id
GROUP BY 1, 2
