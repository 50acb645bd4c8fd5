SELECT timezone('UTC', date_trunc('hour', timezone('UTC', u.captured_at))) AS window_start,
       b.source, count(*) AS rows
FROM address_updates u LEFT JOIN update_batches b ON b.batch_id = u.batch_id
GROUP BY 1, 2
