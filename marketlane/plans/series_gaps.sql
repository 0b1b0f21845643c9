WITH filled AS (
  SELECT DISTINCT symbol, multiplier, timespan, step, t // step * step AS slot_start
  FROM (SELECT *, multiplier * CASE timespan WHEN 'minute' THEN 60000 WHEN 'hour' THEN 3600000 WHEN 'day' THEN 86400000 END AS step
        FROM bars)
  WHERE step > 0
), series AS (
  SELECT symbol, multiplier, timespan, step, min(slot_start) AS first_slot, max(slot_start) AS last_slot FROM filled GROUP BY ALL
), expected AS (
  SELECT DISTINCT symbol, multiplier, timespan,
    unnest(range(greatest(first_slot, epoch_us(opens_at) // 1000 // step * step),
                 least(last_slot, (epoch_us(closes_at) - 1) // 1000 // step * step) + 1, step)) AS slot_start
  FROM series JOIN trading_sessions USING (symbol) WHERE opens_at < closes_at
)
SELECT * FROM expected ANTI JOIN filled USING (symbol, multiplier, timespan, slot_start)
