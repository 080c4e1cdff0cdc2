-- Per target, the number of pairs whose winning valid change is an add.
WITH valid AS (
  SELECT DISTINCT ON (change_id) change_id, src_id, dst_id, lower(trim(op)) = 'add' AS is_add, event_time
  FROM link_changes
  WHERE dst_id IS NOT NULL AND lower(trim(op)) IN ('add', 'remove')),
win AS (SELECT src_id, dst_id, arg_max(is_add, (event_time, change_id)) AS present FROM valid GROUP BY 1, 2)
SELECT dst_id, count(*) AS sources FROM win WHERE present GROUP BY 1
