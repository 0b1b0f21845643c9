SELECT load_id, row_index, symbol, multiplier, timespan, v AS volume, o AS open, c AS close,
       h AS high, l AS low, t AS timestamp, n AS transactions
FROM bars
