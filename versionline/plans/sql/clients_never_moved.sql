WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history), p AS (SELECT DISTINCT Id, address, movedIn FROM h WHERE d IS NOT NULL)
SELECT Id, first(address) AS address, first(movedIn) AS movedIn FROM p GROUP BY Id HAVING count(*) = 1
