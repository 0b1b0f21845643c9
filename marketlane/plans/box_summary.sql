WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), long AS (
  SELECT symbol, multiplier, timespan, t, column_name,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT symbol, multiplier, timespan, t, v, vw, o, c, h, l FROM sb)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (v, vw, o, c, h, l))
)
SELECT symbol, multiplier, timespan, column_name,
  round(min(value), 2) AS min, round(quantile_cont(value, 0.05), 2) AS p05,
  round(quantile_cont(value, 0.25), 2) AS p25, round(quantile_cont(value, 0.5), 2) AS p50,
  round(quantile_cont(value, 0.75), 2) AS p75, round(quantile_cont(value, 0.95), 2) AS p95,
  round(max(value), 2) AS max,
  quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lower_whisker,
  quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS upper_whisker
FROM long WHERE value IS NOT NULL GROUP BY ALL
