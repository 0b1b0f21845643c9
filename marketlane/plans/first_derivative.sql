WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), x AS (SELECT *, CASE WHEN isnan(c) THEN NULL ELSE c END AS cc FROM sb)
SELECT symbol, multiplier, timespan, t, c,
       cc - lag(cc) OVER (PARTITION BY symbol, multiplier, timespan ORDER BY t) AS d1
FROM x
