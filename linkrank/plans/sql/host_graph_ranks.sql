-- Hosts ranked on the graph of links between pages of different hosts, ten rounds.
WITH g AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
e AS (SELECT DISTINCT a.host_id AS src, b.host_id AS dst
      FROM g JOIN web_nodes a ON g.src = a.node_id JOIN web_nodes b ON g.dst = b.node_id
      WHERE a.host_id <> b.host_id
        AND a.host_id IN (SELECT host_id FROM hosts) AND b.host_id IN (SELECT host_id FROM hosts)),
v AS (SELECT host_id AS id FROM hosts),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
g2 AS (SELECT v.id, coalesce(o.c, 0) AS c FROM v LEFT JOIN (SELECT src AS id, count(*) AS c FROM e GROUP BY 1) o USING (id)),
r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM v),
r1 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r0 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r0 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r2 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r1 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r1 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r3 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r2 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r2 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r4 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r3 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r3 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r5 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r4 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r4 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r6 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r5 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r5 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r7 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r6 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r6 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r8 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r7 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r7 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r9 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r8 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r8 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id)),
r10 AS MATERIALIZED (
  SELECT g2.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r9 r JOIN g2 USING (id) WHERE g2.c = 0) / (SELECT n FROM n)) AS rank
  FROM g2 LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g2.c) AS s
                    FROM e JOIN r9 r ON e.src = r.id JOIN g2 ON g2.id = e.src GROUP BY 1) i USING (id))
SELECT id AS host_id, rank FROM r10
