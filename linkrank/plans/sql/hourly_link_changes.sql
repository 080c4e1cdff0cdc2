-- Valid changes per UTC event hour, counting those that arrive at most two hours after the hour ends.
WITH valid AS (
  SELECT DISTINCT ON (change_id) change_id, lower(trim(op)) = 'add' AS is_add, event_time, arrival_time
  FROM link_changes
  WHERE dst_id IS NOT NULL AND lower(trim(op)) IN ('add', 'remove')),
h AS (SELECT *, (epoch_us(event_time) // 3600000000) * 3600000000 AS hour_us FROM valid)
SELECT make_timestamp(hour_us) AS window_start,
       count(*) FILTER (WHERE is_add) AS adds,
       count(*) FILTER (WHERE NOT is_add) AS removes
FROM h
WHERE epoch_us(arrival_time) <= hour_us + 3 * 3600000000
GROUP BY hour_us
