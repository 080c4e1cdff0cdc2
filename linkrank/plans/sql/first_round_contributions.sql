-- Rank carried by every routed edge in the first round.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
v AS (SELECT node_id AS id FROM web_nodes UNION SELECT src FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
routed AS (SELECT src, dst FROM e UNION ALL SELECT id, 0 FROM v WHERE id NOT IN (SELECT src FROM e)),
od AS (SELECT src, count(*) AS c FROM routed GROUP BY 1),
contribs AS (SELECT r.dst AS id, (1.0::DOUBLE / (SELECT n FROM n)) / od.c AS contrib
             FROM routed r JOIN od USING (src)),
inflow AS (SELECT id, sum(contrib) AS inflow FROM contribs GROUP BY 1),
mass AS (SELECT coalesce(sum(inflow), 0.0) AS mass, coalesce(sum(inflow), 0.0) / (SELECT n FROM n) AS share
         FROM inflow WHERE id = 0),
damped AS (SELECT id, CASE WHEN id = 0 THEN 0.0
                           ELSE 0.15 / (SELECT n FROM n) + 0.85 * (inflow + (SELECT share FROM mass)) END AS rank
           FROM inflow)
SELECT id, contrib FROM contribs
