-- Edges of the link graph plus an edge to the sink 0 from every vertex without an out-edge.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
v AS (SELECT node_id AS id FROM web_nodes UNION SELECT src FROM e UNION SELECT dst FROM e)
SELECT src AS src_id, dst AS dst_id FROM e
UNION ALL
SELECT id, 0 FROM v WHERE id NOT IN (SELECT src FROM e)
