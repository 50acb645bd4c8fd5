WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history)
SELECT Id, firstName, lastName, address, movedIn, movedOut, status,
       CASE WHEN d IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY Id, d IS NULL ORDER BY d) AS INTEGER) END AS version
FROM h
