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
SELECT symbol, multiplier, timespan, column_name, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY ALL
