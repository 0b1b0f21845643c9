WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), s AS (
  SELECT *, sum(v) OVER w AS s, sum(CASE WHEN v > 0 THEN v * ln(v) ELSE 0 END) OVER w AS vlnv,
         max(CASE WHEN v < 0 THEN 1 ELSE 0 END) OVER w AS neg
  FROM sb WINDOW w AS (PARTITION BY symbol, multiplier, timespan ORDER BY t
                       ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT symbol, multiplier, timespan, t, v,
       CASE WHEN neg = 0 AND s <> 0 THEN ln(s) - vlnv / s END AS entropy
FROM s
