SELECT column_name, list_sort(list(value)) AS distinct_values, count(*) AS n_distinct,
       least(count(*), 10) AS n_capped
FROM (SELECT column_name, value, count(*) AS count FROM (
  SELECT 'ticker' AS column_name, ticker AS value FROM bar_requests
  UNION ALL SELECT 'timespan', timespan FROM bar_requests
  UNION ALL SELECT 'multiplier', CAST(multiplier AS VARCHAR) FROM bar_requests)
WHERE value IS NOT NULL GROUP BY ALL) GROUP BY column_name
