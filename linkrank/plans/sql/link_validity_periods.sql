-- Periods between the first of a run of adds and the first of the next run of removes, per pair.
WITH valid AS (
  SELECT DISTINCT ON (change_id) change_id, src_id, dst_id, lower(trim(op)) = 'add' AS is_add, event_time
  FROM link_changes
  WHERE dst_id IS NOT NULL AND lower(trim(op)) IN ('add', 'remove')),
c AS (SELECT src_id, dst_id, event_time, arg_max(is_add, change_id) AS is_add FROM valid GROUP BY ALL),
turns AS (SELECT *, lag(is_add) OVER w AS before FROM c
          WINDOW w AS (PARTITION BY src_id, dst_id ORDER BY event_time) QUALIFY before IS DISTINCT FROM is_add),
ends AS (SELECT *, lead(event_time) OVER (PARTITION BY src_id, dst_id ORDER BY event_time) AS following FROM turns)
SELECT src_id, dst_id, CASE WHEN is_add THEN event_time END AS valid_from,
       CASE WHEN is_add THEN following ELSE event_time END AS valid_to
FROM ends WHERE is_add OR before IS NULL
