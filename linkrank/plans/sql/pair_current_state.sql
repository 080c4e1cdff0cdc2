-- Winning valid change of every source-target pair: latest event time, ties to the larger change id.
WITH valid AS (
  SELECT DISTINCT ON (change_id) change_id, src_id, dst_id, lower(trim(op)) = 'add' AS is_add, event_time
  FROM link_changes
  WHERE dst_id IS NOT NULL AND lower(trim(op)) IN ('add', 'remove'))
SELECT src_id, dst_id,
       arg_max(is_add, (event_time, change_id)) AS present,
       arg_max(change_id, (event_time, change_id)) AS last_change_id,
       arg_max(event_time, (event_time, change_id)) AS last_event_time
FROM valid GROUP BY 1, 2
