WITH sb AS (
  SELECT symbol, multiplier, timespan, t, v, o, c, h, l, CAST(date_trunc('month', make_timestamp(t * 1000)) AS DATE) AS month
  FROM (SELECT * FROM bars
        QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                                   ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1)
  WHERE c > 0 AND NOT isnan(c) AND o IS NOT NULL AND NOT isnan(o) AND v IS NOT NULL AND NOT isnan(v)
    AND h IS NOT NULL AND NOT isnan(h) AND l IS NOT NULL AND NOT isnan(l)
), x AS (
  SELECT *, ln(c / lag(c) OVER (PARTITION BY symbol, multiplier, timespan ORDER BY t)) AS change,
    1 - c / max(c) OVER (PARTITION BY symbol, multiplier, timespan, month ORDER BY t) AS fall
  FROM sb
), m AS (
  SELECT symbol, multiplier, timespan, month, count(*) AS bars, arg_min(o, t) AS open, max(h) AS high, min(l) AS low,
    arg_max(c, t) AS close, sum(v) AS volume, stddev_samp(change) AS volatility, max(fall) AS max_fall
  FROM x GROUP BY ALL
)
SELECT symbol, multiplier, timespan, month, bars, open, high, low, close, volume,
  close / lag(close) OVER (PARTITION BY symbol, multiplier, timespan ORDER BY month) - 1 AS month_return, volatility, max_fall
FROM m
