WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
)
SELECT symbol, multiplier, timespan, t, c,
       ntile(4) OVER (PARTITION BY symbol, multiplier, timespan ORDER BY c, t) AS quartile
FROM sb WHERE c IS NOT NULL AND NOT isnan(c)
