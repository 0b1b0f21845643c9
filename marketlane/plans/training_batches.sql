WITH sb AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                             ORDER BY loaded_at DESC, load_id DESC, row_index DESC) = 1
), w AS (SELECT symbol, multiplier, timespan, greatest(count(*) - 9, 0) AS nw FROM sb GROUP BY ALL),
b AS (SELECT symbol, multiplier, timespan, nw, unnest(range(0, (nw + 63) // 64)) AS batch_id FROM w WHERE nw > 0)
SELECT symbol, multiplier, timespan, batch_id, least(batch_id * 64 + 63, nw - 1) - batch_id * 64 + 1 AS windows,
       batch_id * 64 AS first_window, least(batch_id * 64 + 63, nw - 1) AS last_window
FROM b
