WITH r AS (
  SELECT count(*) AS child_rows,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM global_temps g WHERE g.dt = c.dt)) AS unmatched
  FROM city_temps c
)
SELECT child_rows, unmatched, unmatched = 0 AS holds FROM r
