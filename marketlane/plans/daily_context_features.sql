WITH sb AS (
  SELECT *, CASE WHEN isnan(c) THEN NULL ELSE c END AS x FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), daily AS (
  SELECT symbol, t + 86400000 AS complete, t AS day_t, c AS day_close, avg(x) OVER w AS day_avg_close, stddev_samp(x) OVER w AS day_std_close
  FROM sb WHERE multiplier = 1 AND timespan = 'day'
  WINDOW w AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT b.symbol, multiplier, timespan, t, c, day_t, day_close, day_avg_close, day_std_close
FROM (SELECT * FROM sb WHERE timespan IN ('minute', 'hour')) b
ASOF LEFT JOIN daily d ON b.symbol = d.symbol AND b.t >= d.complete
