SELECT *, CASE WHEN Id IS NULL THEN 'null_key' ELSE 'bad_date' END AS reason
FROM address_updates WHERE Id IS NULL OR CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END IS NULL
