WITH r AS (SELECT batch_id, replay_of FROM update_batches WHERE replay_of IS NOT NULL
), c AS (
  SELECT batch_id, Id, firstName, lastName, address, movedIn, captured_at, count(*) AS n FROM address_updates GROUP BY ALL
), bal AS (
  SELECT r.batch_id AS pair, c.Id, c.firstName, c.lastName, c.address, c.movedIn, c.captured_at, c.n
  FROM r JOIN c ON c.batch_id = r.batch_id
  UNION ALL
  SELECT r.batch_id AS pair, c.Id, c.firstName, c.lastName, c.address, c.movedIn, c.captured_at, -c.n
  FROM r JOIN c ON c.batch_id = r.replay_of
), off AS (
  SELECT pair, max(abs(s)) AS m FROM (SELECT pair, Id, firstName, lastName, address, movedIn, captured_at, sum(n) AS s FROM bal GROUP BY ALL) GROUP BY pair
)
SELECT r.batch_id, r.replay_of,
       (SELECT count(*) FROM address_updates u WHERE u.batch_id = r.batch_id) AS rows,
       (SELECT count(*) FROM address_updates u WHERE u.batch_id = r.replay_of) AS original_rows,
       coalesce(off.m, 0) = 0 AS same_content
FROM r LEFT JOIN off ON off.pair = r.batch_id
