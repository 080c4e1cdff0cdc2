-- Ten deferred rounds over the saved state in both teleport forms, then the fold.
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
a0 AS MATERIALIZED (SELECT id, next, rank FROM acc),
a1 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a0 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a0
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a2 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a1 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a1
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a3 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a2 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a2
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a4 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a3 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a3
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a5 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a4 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a4
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a6 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a5 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a5
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a7 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a6 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a6
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a8 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a7 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a7
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a9 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a8 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a8
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
a10 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 / (SELECT n FROM nn) + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM a9 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM a9
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b0 AS MATERIALIZED (SELECT id, next, rank FROM acc),
b1 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b0 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b0
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b2 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b1 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b1
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b3 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b2 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b2
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b4 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b3 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b3
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b5 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b4 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b4
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b6 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b5 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b5
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b7 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b6 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b6
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b8 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b7 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b7
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b9 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b8 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b8
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id)),
b10 AS MATERIALIZED (
  SELECT fr.id, fr.next, 0.15 + 0.85 * (coalesce(s.sent, 0.0)
         + CASE WHEN fr.id <> 0 THEN (SELECT coalesce(sum(rank), 0.0) FROM b9 WHERE id = 0) / (SELECT n FROM nn) ELSE 0.0 END) AS rank
  FROM fr LEFT JOIN (SELECT next AS id, sum(rank) AS sent FROM b9
                     WHERE next IS NOT NULL AND id <> 0 GROUP BY 1) s USING (id))
SELECT 'normalized' AS teleport, vv.id, coalesce(d.rank, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM a10 WHERE id = 0) / (SELECT n FROM nn) AS rank
FROM vv LEFT JOIN a10 d USING (id)
UNION ALL
SELECT 'unnormalized' AS teleport, vv.id, coalesce(d.rank, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM b10 WHERE id = 0) / (SELECT n FROM nn) AS rank
FROM vv LEFT JOIN b10 d USING (id)
