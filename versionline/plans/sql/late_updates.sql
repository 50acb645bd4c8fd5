WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), latest AS (SELECT Id, max(d) AS ld FROM h WHERE d IS NOT NULL GROUP BY Id
), txt AS (SELECT h.Id, l.ld, min(h.movedIn) AS latest_stored FROM h JOIN latest l ON h.Id = l.Id AND h.d = l.ld GROUP BY h.Id, l.ld)
SELECT u.*, t.latest_stored FROM address_updates u JOIN txt t ON t.Id = u.Id
WHERE CASE WHEN regexp_full_match(u.movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(u.movedIn, '%d-%m-%Y') AS DATE) END < t.ld
