-- Targets receiving at least one percent of all edges of the link graph.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
t AS (SELECT count(*) AS total FROM e)
SELECT dst AS dst_id, count(*) AS in_links, count(*) / (SELECT total FROM t) AS share,
       count(DISTINCT src) AS sources
FROM e GROUP BY dst
HAVING count(*) >= 0.01 * (SELECT total FROM t)
