WITH u AS (SELECT DISTINCT ON (tick_id) * FROM ticks ORDER BY tick_id),
tb AS (
  SELECT symbol, (floor(epoch_ms(event_time) / 14400000) * 14400000)::BIGINT AS t,
         arg_min(price, (event_time, tick_id)) AS o, max(price) AS h, min(price) AS l,
         arg_max(price, (event_time, tick_id)) AS c, sum(coalesce(size, 0)) AS v,
         CASE WHEN sum(coalesce(size, 0)) <> 0
              THEN sum(price * coalesce(size, 0)) / sum(coalesce(size, 0)) END AS vw,
         count(*) AS n
  FROM u WHERE price IS NOT NULL GROUP BY ALL
), x AS (SELECT symbol, t, c, c AS cc FROM tb), s AS (
  SELECT *, max(cc) OVER w AS mx, min(cc) OVER w AS mn, avg(cc) OVER w AS av,
    quantile_cont(cc, 0.5) OVER w AS med, stddev_samp(cc) OVER w AS sd,
    skewness(cc) OVER w AS sk, kurtosis_pop(cc) OVER w AS ku,
    var_pop(cc) OVER w AS vp, count(cc) OVER w AS nn
  FROM x WINDOW w AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT symbol, t, c, mx AS moving_max_close, mn AS moving_min_close, av AS moving_avg_close,
  mx - mn AS range_close, med AS moving_median_close, sd AS moving_std_close,
  CASE WHEN nn < 2 OR vp = 0 THEN NULL WHEN nn = 2 THEN 0.0
       ELSE sk * (nn - 2) / sqrt(nn * (nn - 1)) END AS moving_skew_close, CASE WHEN nn < 2 OR vp = 0 THEN NULL ELSE ku END AS moving_kurt_close
FROM s
