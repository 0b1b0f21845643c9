WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
)
SELECT symbol, multiplier, timespan, t,
       row_number() OVER (PARTITION BY symbol, multiplier, timespan ORDER BY t) AS rn, c
FROM sb
