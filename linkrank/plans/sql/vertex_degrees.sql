-- In- and out-degree of every vertex of the link graph, with distinct neighbours.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
v AS (SELECT node_id AS id FROM web_nodes UNION SELECT src FROM e UNION SELECT dst FROM e),
o AS (SELECT src AS id, count(*) AS out_links, count(DISTINCT dst) AS out_targets FROM e GROUP BY 1),
i AS (SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS in_sources FROM e GROUP BY 1)
SELECT v.id AS node_id, coalesce(out_links, 0) AS out_links, coalesce(in_links, 0) AS in_links,
       coalesce(out_targets, 0) AS out_targets, coalesce(in_sources, 0) AS in_sources
FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id)
