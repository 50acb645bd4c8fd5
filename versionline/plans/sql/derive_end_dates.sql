WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history)
SELECT Id, firstName, lastName, address, movedIn, lead(movedIn) OVER (PARTITION BY Id ORDER BY d NULLS FIRST, address NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST, movedIn NULLS FIRST, movedOut NULLS FIRST, status NULLS FIRST) AS movedOut, status FROM h
