-- Source-target pairs present after the latest valid change of each pair is applied.
WITH base AS (SELECT DISTINCT src_id, dst_id FROM web_links WHERE dst_id IS NOT NULL),
valid AS (
  SELECT DISTINCT ON (change_id) change_id, src_id, dst_id, lower(trim(op)) = 'add' AS is_add, event_time
  FROM link_changes
  WHERE dst_id IS NOT NULL AND lower(trim(op)) IN ('add', 'remove')),
win AS (SELECT src_id, dst_id, arg_max(is_add, (event_time, change_id)) AS is_add
        FROM valid GROUP BY 1, 2)
SELECT src_id, dst_id, CASE WHEN w.src_id IS NULL THEN 'base' ELSE 'change' END AS source
FROM base b FULL JOIN win w USING (src_id, dst_id)
WHERE coalesce(w.is_add, b.src_id IS NOT NULL)
