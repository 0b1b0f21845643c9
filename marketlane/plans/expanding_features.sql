WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), x AS (SELECT *, CASE WHEN isnan(c) THEN NULL ELSE c END AS cc FROM sb), s AS (
  SELECT *, max(cc) OVER w AS mx, min(cc) OVER w AS mn, avg(cc) OVER w AS av,
    quantile_cont(cc, 0.5) OVER w AS med, stddev_samp(cc) OVER w AS sd,
    skewness(cc) OVER w AS sk, kurtosis_pop(cc) OVER w AS ku,
    var_pop(cc) OVER w AS vp, count(cc) OVER w AS nn
  FROM x WINDOW w AS (PARTITION BY symbol, multiplier, timespan ORDER BY t
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, multiplier, timespan, t, c, mx AS max_close, mn AS min_close, av AS avg_close,
  mx - mn AS range_close, med AS median_close, sd AS std_close,
  CASE WHEN nn < 2 OR vp = 0 THEN NULL WHEN nn = 2 THEN 0.0
       ELSE sk * (nn - 2) / sqrt(nn * (nn - 1)) END AS skew_close, CASE WHEN nn < 2 OR vp = 0 THEN NULL ELSE ku END AS kurt_close
FROM s
