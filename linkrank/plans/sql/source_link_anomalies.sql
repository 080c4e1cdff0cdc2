-- Sources with self-links or targets they link to more than once.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
p AS (SELECT src, dst, count(*) AS n FROM e GROUP BY 1, 2),
s AS (SELECT src AS src_id, sum(CASE WHEN src = dst THEN n ELSE 0 END) AS self_links,
             count(*) FILTER (WHERE n >= 2) AS repeated_targets, sum(n) AS out_links
      FROM p GROUP BY 1)
SELECT src_id, CAST(self_links AS BIGINT) AS self_links, repeated_targets,
       CAST(out_links AS BIGINT) AS out_links
FROM s WHERE self_links > 0 OR repeated_targets > 0
