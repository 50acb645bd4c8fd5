WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history)
SELECT Id, firstName, lastName, address, movedIn FROM h WHERE status AND d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY d DESC, address DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST) = 1
