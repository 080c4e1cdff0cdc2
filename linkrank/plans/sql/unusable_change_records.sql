-- Change records no merge may apply: NULL target first, then an unknown operation.
SELECT * FROM (
  SELECT change_id, op,
         CASE WHEN dst_id IS NULL THEN 'null_target'
              WHEN op IS NULL OR lower(trim(op)) NOT IN ('add', 'remove') THEN 'unknown_op'
         END AS reason
  FROM (SELECT DISTINCT ON (change_id) * FROM link_changes))
WHERE reason IS NOT NULL
