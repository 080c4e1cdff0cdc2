-- Host names lower-cased with one final dot removed, and the smallest id sharing each name.
WITH h AS (
  SELECT host_id, regexp_replace(lower(host_name), '\.$', '') AS norm_name FROM hosts)
SELECT host_id, norm_name, min(host_id) OVER (PARTITION BY norm_name) AS canonical_host_id
FROM h
