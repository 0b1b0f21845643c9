WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
)
SELECT symbol, multiplier, timespan, t,
       row_number() OVER (PARTITION BY symbol, multiplier, timespan ORDER BY t) - 1 AS pos,
       [CASE WHEN isnan(v) THEN NULL ELSE v END, CASE WHEN isnan(vw) THEN NULL ELSE vw END,
     CASE WHEN isnan(o) THEN NULL ELSE o END, CASE WHEN isnan(c) THEN NULL ELSE c END,
     CASE WHEN isnan(h) THEN NULL ELSE h END, CASE WHEN isnan(l) THEN NULL ELSE l END] AS features
FROM sb
