WITH j AS (
  SELECT b.source, epoch_us(b.received_at) - epoch_us(u.captured_at) AS delay
  FROM address_updates u LEFT JOIN update_batches b ON b.batch_id = u.batch_id
)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM j GROUP BY source
