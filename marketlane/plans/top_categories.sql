SELECT column_name, rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C") AS rank
  FROM (SELECT column_name, value, count(*) AS count FROM (
  SELECT 'ticker' AS column_name, ticker AS value FROM bar_requests
  UNION ALL SELECT 'timespan', timespan FROM bar_requests
  UNION ALL SELECT 'multiplier', CAST(multiplier AS VARCHAR) FROM bar_requests)
WHERE value IS NOT NULL GROUP BY ALL)) WHERE rank <= 10
