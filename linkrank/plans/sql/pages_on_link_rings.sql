-- Number of rings a -> b -> c -> a that each page lies on.
WITH e AS (SELECT DISTINCT src_id AS s, dst_id AS d FROM web_links WHERE dst_id IS NOT NULL AND src_id <> dst_id),
rings AS (SELECT x.s AS a, x.d AS b, y.d AS c
          FROM e x JOIN e y ON y.s = x.d JOIN e z ON z.s = y.d AND z.d = x.s
          WHERE x.s < x.d AND x.s < y.d)
SELECT id AS node_id, count(*) AS rings
FROM (SELECT unnest([a, b, c]) AS id FROM rings) GROUP BY 1
