WITH u AS (SELECT DISTINCT ON (tick_id) * FROM ticks ORDER BY tick_id),
tb AS (
  SELECT symbol, (floor(epoch_ms(event_time) / 14400000) * 14400000)::BIGINT AS t,
         arg_min(price, (event_time, tick_id)) AS o, max(price) AS h, min(price) AS l,
         arg_max(price, (event_time, tick_id)) AS c, sum(coalesce(size, 0)) AS v,
         CASE WHEN sum(coalesce(size, 0)) <> 0
              THEN sum(price * coalesce(size, 0)) / sum(coalesce(size, 0)) END AS vw,
         count(*) AS n
  FROM u WHERE price IS NOT NULL GROUP BY ALL
)
SELECT symbol, t, o, h, l, c, v, vw, n FROM tb
