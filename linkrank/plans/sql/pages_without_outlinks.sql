-- Vertices of the link graph with no out-edge, their in-links and whether they are pages.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
v AS (SELECT node_id AS id FROM web_nodes UNION SELECT src FROM e UNION SELECT dst FROM e)
SELECT v.id AS node_id,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_links,
       v.id IN (SELECT node_id FROM web_nodes) AS crawled
FROM v WHERE v.id NOT IN (SELECT src FROM e)
