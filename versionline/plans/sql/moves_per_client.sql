WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history)
SELECT Id, min(d) AS first_moved_in, max(d) AS last_moved_in, CAST(count(DISTINCT d) - 1 AS BIGINT) AS moves
FROM h WHERE d IS NOT NULL GROUP BY Id
