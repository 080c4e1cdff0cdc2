-- Status of every trust seed: bad weight, unknown page, duplicate (topic, page) or ok.
WITH s AS (
  SELECT seed_id, lower(trim(topic)) AS topic_norm, node_id, weight,
         weight IS NOT NULL AND weight > 0 AS good FROM trust_seeds),
best AS (
  SELECT topic_norm, node_id, arg_max(seed_id, (weight, -seed_id)) AS best_seed
  FROM s WHERE good GROUP BY 1, 2)
SELECT s.seed_id, s.topic_norm,
       CASE WHEN NOT s.good THEN 'bad_weight'
            WHEN s.node_id NOT IN (SELECT node_id FROM web_nodes) THEN 'unknown_page'
            WHEN b.best_seed <> s.seed_id THEN 'duplicate'
            ELSE 'ok' END AS status
FROM s LEFT JOIN best b USING (topic_norm, node_id)
