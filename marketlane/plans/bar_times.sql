SELECT DISTINCT t, make_timestamp(floor(t / 1000)::BIGINT * 1000000) AS new_datetime,
       make_timestamp(t * 1000) AS datetime
FROM bars
