-- For every page the ten pages with the most similar set of linking pages.
WITH e AS (SELECT DISTINCT src_id AS s, dst_id AS d FROM web_links WHERE dst_id IS NOT NULL AND src_id <> dst_id),
n AS (SELECT d, count(*) AS n FROM e GROUP BY 1),
p AS (SELECT x.d AS a, y.d AS b, count(*) AS shared FROM e x JOIN e y ON x.s = y.s AND x.d <> y.d GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT a, b, shared, shared::DOUBLE / (na.n + nb.n - shared) AS similarity
      FROM p JOIN n na ON na.d = a JOIN n nb ON nb.d = b)
SELECT a AS node_id, pos::INTEGER AS pos, b AS related_id, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, shared DESC, b) AS pos FROM r)
WHERE pos <= 10
