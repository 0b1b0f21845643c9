WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), long AS (
  SELECT symbol, multiplier, timespan, t, column_name,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT symbol, multiplier, timespan, t, v, vw, o, c, h, l FROM sb)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (v, vw, o, c, h, l))
), fenced AS (
  SELECT l.*, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper
  FROM long l JOIN (
    SELECT symbol, multiplier, timespan, column_name, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.75) AS q3
    FROM long WHERE value IS NOT NULL GROUP BY ALL) q
  USING (symbol, multiplier, timespan, column_name)
  WHERE l.value IS NOT NULL
)
SELECT symbol, multiplier, timespan, t, column_name, value, q1, q3, lower, upper FROM fenced
