-- The gather of one deferred round: successor and received rank per id.
WITH b AS (SELECT line_id, shard, line, regexp_replace(line, '\r$', '') AS body FROM rank_state_lines),
m AS (SELECT *, regexp_full_match(body, '([0-9]+)\t([0-9]+|dummy|null),([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') AS ok
      FROM b),
p AS (SELECT line_id, shard, line,
             TRY_CAST(regexp_extract(body, '^([0-9]+)\t', 1) AS BIGINT) AS id,
             regexp_extract(body, '\t([^,]*),', 1) AS nt,
             TRY_CAST(regexp_extract(body, ',([^,]*)$', 1) AS DOUBLE) AS rank
      FROM m WHERE ok),
wf AS (SELECT line_id, shard, line, id,
              CASE WHEN nt IN ('dummy', 'null') THEN NULL ELSE TRY_CAST(nt AS BIGINT) END AS next, rank
       FROM p
       WHERE id IS NOT NULL AND rank IS NOT NULL AND isfinite(rank)
         AND (nt IN ('dummy', 'null') OR TRY_CAST(nt AS BIGINT) IS NOT NULL)
         AND ((nt = 'dummy') = (id = 0))),
acc AS (SELECT id, next, rank FROM wf WHERE id IN (SELECT id FROM wf GROUP BY id HAVING count(*) = 1)),
vv AS (SELECT id FROM acc WHERE id <> 0 UNION SELECT next FROM acc WHERE next IS NOT NULL AND next <> 0),
nn AS (SELECT count(*)::DOUBLE AS n FROM vv),
s0 AS (SELECT coalesce(sum(rank), 0.0) AS r0 FROM acc WHERE id = 0),
msg AS (SELECT id, 'structure' AS kind, next, rank AS value FROM acc
        UNION ALL SELECT next, 'edge', NULL, rank FROM acc WHERE next IS NOT NULL AND id <> 0
        UNION ALL SELECT id, 'sink', NULL, (SELECT r0 FROM s0) / (SELECT n FROM nn) FROM vv),
gat AS (SELECT id, max(CASE WHEN kind = 'structure' THEN next END) AS next,
               coalesce(sum(CASE WHEN kind <> 'structure' THEN value END), 0.0) AS inflow
        FROM msg GROUP BY id)
SELECT id, next, inflow FROM gat
