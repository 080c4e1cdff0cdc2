-- Starting vector of the link graph: 1/N per vertex plus the sink at 0.0.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
v AS (SELECT node_id AS id FROM web_nodes UNION SELECT src FROM e UNION SELECT dst FROM e)
SELECT id AS node_id, 1.0::DOUBLE / (SELECT count(*) FROM v) AS rank FROM v
UNION ALL SELECT 0, 0.0
