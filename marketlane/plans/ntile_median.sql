WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), x AS (SELECT *, CASE WHEN isnan(c) THEN NULL ELSE c END AS cc FROM sb), r AS (
  SELECT symbol, multiplier, timespan, cc,
         row_number() OVER (PARTITION BY symbol, multiplier, timespan ORDER BY cc) AS rk,
         count(cc) OVER (PARTITION BY symbol, multiplier, timespan) AS n
  FROM x WHERE cc IS NOT NULL
), series AS (SELECT DISTINCT symbol, multiplier, timespan FROM sb)
SELECT s.symbol, s.multiplier, s.timespan, coalesce(max(r.n), 0) AS n,
       max(CASE WHEN r.n >= 2 AND r.rk = 2 * (r.n // 4) + least(r.n % 4, 2) THEN r.cc END) AS tile_median
FROM series s LEFT JOIN r USING (symbol, multiplier, timespan) GROUP BY ALL
