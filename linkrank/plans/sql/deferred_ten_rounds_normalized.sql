-- Ten deferred rounds over the saved state with teleport 0.15/N, then the fold.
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
fr AS (SELECT ids.id, a.next FROM (SELECT id FROM vv UNION SELECT 0 FROM acc WHERE id = 0 OR next = 0) ids
       LEFT JOIN acc a USING (id)),
d0 AS MATERIALIZED (SELECT id, next, rank FROM acc),
d1 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d0 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d0
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d2 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d1 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d1
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d3 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d2 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d2
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d4 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d3 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d3
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d5 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d4 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d4
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d6 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d5 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d5
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d7 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d6 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d6
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d8 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d7 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d7
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d9 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d8 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d8
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
d10 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM d9 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM d9
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id))
SELECT vv.id, coalesce(d.rank, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM d10 WHERE id = 0) / (SELECT n FROM nn) AS rank
FROM vv LEFT JOIN d10 d USING (id)
