WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), x AS (SELECT symbol, multiplier, timespan, t, CASE WHEN isnan(v) THEN NULL ELSE v END AS x_v, CASE WHEN isnan(vw) THEN NULL ELSE vw END AS x_vw, CASE WHEN isnan(o) THEN NULL ELSE o END AS x_o, CASE WHEN isnan(c) THEN NULL ELSE c END AS x_c, CASE WHEN isnan(h) THEN NULL ELSE h END AS x_h, CASE WHEN isnan(l) THEN NULL ELSE l END AS x_l FROM sb),
st AS (SELECT symbol, multiplier, timespan, avg(x_v) AS mu_v, stddev_pop(x_v) AS sd_v, avg(x_vw) AS mu_vw, stddev_pop(x_vw) AS sd_vw, avg(x_o) AS mu_o, stddev_pop(x_o) AS sd_o, avg(x_c) AS mu_c, stddev_pop(x_c) AS sd_c, avg(x_h) AS mu_h, stddev_pop(x_h) AS sd_h, avg(x_l) AS mu_l, stddev_pop(x_l) AS sd_l FROM x GROUP BY ALL)
SELECT symbol, multiplier, timespan, t,
       row_number() OVER (PARTITION BY symbol, multiplier, timespan ORDER BY t) - 1 AS pos,
       [CASE WHEN x_v IS NULL THEN NULL WHEN sd_v = 0 THEN 0.0 ELSE (x_v - mu_v) / sd_v END, CASE WHEN x_vw IS NULL THEN NULL WHEN sd_vw = 0 THEN 0.0 ELSE (x_vw - mu_vw) / sd_vw END, CASE WHEN x_o IS NULL THEN NULL WHEN sd_o = 0 THEN 0.0 ELSE (x_o - mu_o) / sd_o END, CASE WHEN x_c IS NULL THEN NULL WHEN sd_c = 0 THEN 0.0 ELSE (x_c - mu_c) / sd_c END, CASE WHEN x_h IS NULL THEN NULL WHEN sd_h = 0 THEN 0.0 ELSE (x_h - mu_h) / sd_h END, CASE WHEN x_l IS NULL THEN NULL WHEN sd_l = 0 THEN 0.0 ELSE (x_l - mu_l) / sd_l END] AS scaled
FROM x JOIN st USING (symbol, multiplier, timespan)
