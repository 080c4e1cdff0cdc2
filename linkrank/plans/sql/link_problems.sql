-- Crawl records with a problem and the first reason that applies.
SELECT * FROM (
  SELECT l.link_id, l.src_id, l.dst_id, l.dst_url,
         CASE WHEN l.dst_id IS NULL THEN 'unresolved_target'
              WHEN l.src_id NOT IN (SELECT node_id FROM web_nodes) THEN 'unknown_source'
              WHEN l.dst_id NOT IN (SELECT node_id FROM web_nodes) THEN 'unknown_target'
         END AS reason
  FROM (SELECT DISTINCT ON (link_id) * FROM web_links) l)
WHERE reason IS NOT NULL
