WITH d AS (
  SELECT symbol, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, tick_id,
         (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
  FROM ticks
), k AS (SELECT symbol, day, tick_id, count(*) AS k, max(delay) AS delay FROM d GROUP BY ALL)
SELECT symbol, day, count(*) AS ticks, sum(k - 1)::BIGINT AS repeats,
       count(*) FILTER (WHERE delay > 600) AS late, max(delay) AS max_delay_seconds
FROM k GROUP BY ALL
