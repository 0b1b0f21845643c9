WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
)
SELECT symbol, multiplier, timespan, make_timestamp(min(t) * 1000) AS first_time,
       make_timestamp(max(t) * 1000) AS last_time, count(*) AS bars
FROM sb GROUP BY ALL
