WITH g AS (
  SELECT symbol, multiplier, timespan, t,
         arg_min({'v': v, 'vw': vw, 'o': o, 'c': c, 'h': h, 'l': l, 'n': n, 'load_id': load_id}, (loaded_at, load_id, row_index)) AS a,
         arg_max({'v': v, 'vw': vw, 'o': o, 'c': c, 'h': h, 'l': l, 'n': n, 'load_id': load_id}, (loaded_at, load_id, row_index)) AS b
  FROM bars GROUP BY ALL HAVING count(DISTINCT load_id) >= 2
), d AS (
  SELECT *, list_filter([CASE WHEN a.v IS DISTINCT FROM b.v THEN 'v' END, CASE WHEN a.vw IS DISTINCT FROM b.vw THEN 'vw' END, CASE WHEN a.o IS DISTINCT FROM b.o THEN 'o' END, CASE WHEN a.c IS DISTINCT FROM b.c THEN 'c' END, CASE WHEN a.h IS DISTINCT FROM b.h THEN 'h' END, CASE WHEN a.l IS DISTINCT FROM b.l THEN 'l' END, CASE WHEN a.n IS DISTINCT FROM b.n THEN 'n' END], lambda x: x IS NOT NULL) AS changed_fields FROM g
)
SELECT symbol, multiplier, timespan, t, a.load_id AS first_load_id, b.load_id AS last_load_id,
       a.c AS old_c, b.c AS new_c, changed_fields
FROM d WHERE len(changed_fields) > 0
