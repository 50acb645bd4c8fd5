WITH u AS (
  SELECT u.*, b.received_at AS arrived,
         u.Id IS NULL OR CASE WHEN regexp_full_match(u.movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(u.movedIn, '%d-%m-%Y') AS DATE) END IS NULL AS bad,
         epoch_us(b.received_at) - epoch_us(u.captured_at) > 86400000000 AS late
  FROM address_updates u LEFT JOIN update_batches b ON b.batch_id = u.batch_id
), p AS (
  SELECT batch_id, count(*) AS rows, count(DISTINCT Id) AS clients,
         count(*) FILTER (WHERE bad) AS rejected_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT Id, firstName, lastName, address, movedIn FROM address_updates x WHERE x.batch_id = u.batch_id)) AS repeated_rows,
         count(*) FILTER (WHERE late) AS late_rows
  FROM u GROUP BY batch_id
)
SELECT p.batch_id, b.source, b.received_at, b.replay_of, p.rows, p.clients, p.rejected_rows, p.repeated_rows, p.late_rows
FROM p LEFT JOIN update_batches b ON b.batch_id = p.batch_id
