-- One immediate round of the link graph from the saved warm rank vector (0.0 where a vertex has no accepted line).
WITH b AS (SELECT line_id, shard, line, regexp_replace(line, '\r$', '') AS body FROM rank_state_lines),
m AS (SELECT *, regexp_full_match(body, '([0-9]+)\t([0-9]+|dummy|null),([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') AS ok
      FROM b),
p AS (SELECT line_id, shard, line,
             TRY_CAST(regexp_extract(body, '^([0-9]+)\t', 1) AS BIGINT) AS id,
             regexp_extract(body, '\t([^,]*),', 1) AS nt,
             TRY_CAST(regexp_extract(body, ',([^,]*)$', 1) AS DOUBLE) AS rank
      FROM m WHERE ok),
wf AS (SELECT line_id, shard, line, id,
              CASE WHEN nt IN ('dummy', 'null') THEN NULL ELSE TRY_CAST(nt AS BIGINT) END AS next, rank
       FROM p
       WHERE id IS NOT NULL AND rank IS NOT NULL AND isfinite(rank)
         AND (nt IN ('dummy', 'null') OR TRY_CAST(nt AS BIGINT) IS NOT NULL)
         AND ((nt = 'dummy') = (id = 0))),
acc AS (SELECT id, next, rank FROM wf WHERE id IN (SELECT id FROM wf GROUP BY id HAVING count(*) = 1)),
e AS (SELECT src_id AS src, dst_id AS dst
      FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
v AS (SELECT node_id AS id FROM web_nodes UNION SELECT src FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
g AS (SELECT v.id, coalesce(o.c, 0) AS c FROM v LEFT JOIN (SELECT src AS id, count(*) AS c FROM e GROUP BY 1) o USING (id)),
r0 AS MATERIALIZED (SELECT v.id, coalesce(a.rank, 0.0) AS rank FROM v LEFT JOIN acc a ON a.id = v.id AND a.id <> 0),
r1 AS MATERIALIZED (
  SELECT g.id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(i.s, 0.0)
         + (SELECT coalesce(sum(r.rank), 0.0) FROM r0 r JOIN g USING (id) WHERE g.c = 0) / (SELECT n FROM n)) AS rank
  FROM g LEFT JOIN (SELECT e.dst AS id, sum(r.rank / g.c) AS s
                   FROM e JOIN r0 r ON e.src = r.id JOIN g ON g.id = e.src GROUP BY 1) i USING (id))
SELECT id AS node_id, rank FROM r1
