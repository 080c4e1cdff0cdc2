-- Vertex and dangling counts, total and smallest rank of a ten-round run.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
v AS (SELECT node_id AS id FROM web_nodes UNION SELECT src FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
g AS (SELECT v.id, coalesce(o.c, 0) AS c FROM v LEFT JOIN (SELECT src AS id, count(*) AS c FROM e GROUP BY 1) o USING (id)),
r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM v),
r1 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r0 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r0 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r2 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r1 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r1 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r3 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r2 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r2 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r4 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r3 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r3 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r5 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r4 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r4 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r6 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r5 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r5 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r7 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r6 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r6 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r8 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r7 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r7 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r9 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r8 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r8 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id)),
r10 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r9 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                    FROM e JOIN r9 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id))
SELECT count(*) AS vertices, count(*) FILTER (WHERE g.c = 0) AS dangling, sum(r.rank) AS rank_total,
       min(r.rank) AS min_rank, 0.15 / count(*) AS floor,
       abs(sum(r.rank) - 1) <= 1e-9 AND min(r.rank) >= 0.15 / count(*) * (1 - 1e-12) AS ok
FROM r10 r JOIN g USING (id)
