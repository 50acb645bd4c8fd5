SELECT Id, firstName, lastName, address, movedIn, min(batch_id) AS first_batch_id, min(captured_at) AS first_captured_at
FROM address_updates
WHERE Id IS NOT NULL AND CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END IS NOT NULL
  AND batch_id NOT IN (SELECT batch_id FROM update_batches WHERE replay_of IS NOT NULL)
GROUP BY ALL
