-- Canonical URL of every page and the smallest page id sharing it.
WITH t AS (SELECT node_id, regexp_replace(regexp_replace(url, '^\s+|\s+$', '', 'g'), '#.*$', '') AS u FROM web_nodes),
p AS (
  SELECT node_id, u,
         regexp_matches(u, '^[A-Za-z][A-Za-z0-9+.\-]*://') AS abs,
         lower(regexp_extract(u, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) AS scheme,
         lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)) AS host,
         regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?]*)', 1) AS path,
         regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*[^?]*(.*)$', 1) AS query
  FROM t),
c AS (
  SELECT node_id,
         CASE WHEN abs THEN
           (CASE WHEN scheme = 'http' THEN 'https' ELSE scheme END) || '://' || host ||
           (CASE WHEN path LIKE '%/' AND path <> '/' THEN left(path, length(path) - 1) ELSE path END) || query
         ELSE u END AS canonical_url
  FROM p)
SELECT node_id, canonical_url, min(node_id) OVER (PARTITION BY canonical_url) AS canonical_id FROM c
