-- `patterns` has the documents of each part by the filters that they fail: part, failures, documents, good, toxic.
WITH RECURSIVE steps AS (
  -- a first filter on each pattern of failures
  SELECT letter AS prefix, letter, bit, 0 AS earlier, CAST(id AS INT) AS failures
  FROM range(32) LATERAL VIEW inline(array(('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16))) AS letter, bit
  UNION ALL
  -- every order so far, followed by a filter that it does not hold yet
  SELECT concat(prefix, next_letter), next_letter, next_bit, earlier | bit, failures
  FROM steps LATERAL VIEW inline(array(('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16))) AS next_letter, next_bit
  WHERE (earlier | bit) & next_bit = 0
),
outcomes AS (
  SELECT prefix, letter, failures, (earlier | bit) & failures = 0 AS kept, bit & failures <> 0 AND earlier & failures = 0 AS removed,
         bit & failures <> 0 AND earlier & failures <> 0 AS redundant, failures = bit AS only_this
  FROM steps
),
metrics AS (
  SELECT part, prefix, letter, sum(if(kept, documents, 0)) AS kept, sum(if(removed, documents, 0)) AS removed,
         sum(if(redundant, documents, 0)) AS redundant, sum(if(only_this, documents, 0)) AS unique_fails,
         sum(if(removed, good, 0)) AS good_lost, sum(if(removed, toxic, 0)) AS toxic_lost
  FROM patterns JOIN outcomes USING (failures)
  GROUP BY part, prefix, letter
),
orders AS (
  SELECT DISTINCT prefix AS filter_order, step, left(prefix, step) AS prefix
  FROM steps LATERAL VIEW explode(sequence(1, 5)) AS step
  WHERE length(prefix) = 5
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM metrics JOIN orders USING (prefix)
