-- Ranks of the crawl's link graph after one immediate round.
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
                    FROM e JOIN r0 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id))
SELECT id AS node_id, rank FROM r1
