SELECT Id, firstName, lastName, address, movedIn, min(batch_id) AS first_batch_id, min(captured_at) AS first_captured_at
FROM address_updates GROUP BY ALL
