-- Starting state of pages laid out as chains of 300: successor and 1/N per vertex, plus the sink.
WITH n AS (SELECT count(*) AS n FROM web_nodes)
SELECT i AS id,
       CASE WHEN i = 0 THEN NULL WHEN i % 300 = 0 OR i = (SELECT n FROM n) THEN 0 ELSE i + 1 END AS next,
       CASE WHEN i = 0 THEN 0.0 ELSE 1.0::DOUBLE / (SELECT n FROM n) END AS rank
FROM range(0, (SELECT n FROM n) + 1) t(i)
