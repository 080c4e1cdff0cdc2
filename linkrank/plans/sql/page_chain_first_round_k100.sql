-- Pages as chains of 100 after one round; ids up to 1000 and the sink.
WITH p AS (SELECT count(*) AS n FROM web_nodes),
e AS (SELECT i AS src, i + 1 AS dst FROM range(1, (SELECT n FROM p) + 1) t(i)
      WHERE i % 100 <> 0 AND i <> (SELECT n FROM p)),
v AS (SELECT i AS id FROM range(1, (SELECT n FROM p) + 1) t(i)),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
g2 AS (SELECT v.id, coalesce(o.c, 0) AS c FROM v LEFT JOIN (SELECT src AS id, count(*) AS c FROM e GROUP BY 1) o USING (id)),
r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM v),
r1 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r0 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r0 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id))
SELECT id, rank FROM r1 WHERE id <= 1000 UNION ALL SELECT 0, 0.0
