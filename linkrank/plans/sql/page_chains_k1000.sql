-- Pages numbered 1..N laid out as chains of 1000 whose tails link to the sink 0.
WITH n AS (SELECT count(*) AS n FROM web_nodes)
SELECT i AS src, CASE WHEN i % 1000 = 0 OR i = (SELECT n FROM n) THEN 0 ELSE i + 1 END AS dst
FROM range(1, (SELECT n FROM n) + 1) t(i)
