-- Pairs of distinct pages linking to each other, with the links each way.
WITH e AS (SELECT src_id AS src, dst_id AS dst
           FROM (SELECT DISTINCT ON (link_id) * FROM web_links WHERE dst_id IS NOT NULL)),
p AS (SELECT src, dst, count(*) AS n FROM e WHERE src <> dst GROUP BY 1, 2)
SELECT a.src AS a, a.dst AS b, a.n AS links_ab, b.n AS links_ba
FROM p a JOIN p b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
