WITH u AS (SELECT DISTINCT Id, firstName, lastName, address, movedIn FROM address_updates
), hd AS (SELECT DISTINCT * FROM address_history
), pairs AS (
  SELECT u.* FROM u JOIN hd ON u.Id = hd.Id AND u.address = hd.address
  WHERE CASE WHEN regexp_full_match(u.movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(u.movedIn, '%d-%m-%Y') AS DATE) END <= CASE WHEN regexp_full_match(hd.movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(hd.movedIn, '%d-%m-%Y') AS DATE) END
), touched AS (SELECT DISTINCT Id FROM u WHERE Id IS NOT NULL
), cand AS (
  SELECT Id, firstName, lastName, address, movedIn, min(origin) AS origin FROM (
    SELECT Id, firstName, lastName, address, movedIn, 0 AS origin FROM address_history WHERE Id IN (SELECT Id FROM touched)
    UNION ALL SELECT Id, firstName, lastName, address, movedIn, 1 AS origin FROM u
  ) GROUP BY ALL
), rows_ AS (
  SELECT c.* FROM cand c WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.Id = c.Id)
  UNION ALL
  SELECT p.*, CASE WHEN EXISTS (
      SELECT 1 FROM address_history s WHERE s.Id = p.Id
        AND s.firstName IS NOT DISTINCT FROM p.firstName AND s.lastName IS NOT DISTINCT FROM p.lastName
        AND s.address IS NOT DISTINCT FROM p.address AND s.movedIn IS NOT DISTINCT FROM p.movedIn)
    THEN 0 ELSE 1 END AS origin
  FROM pairs p
), ordered AS (
  SELECT *, lead(movedIn) OVER w AS nxt, lead(address) OVER w AS nxt_addr
  FROM (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d FROM rows_)
  WINDOW w AS (PARTITION BY Id ORDER BY d NULLS FIRST, origin, address NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST, movedIn NULLS FIRST)
), compat AS (
  SELECT Id, firstName, lastName, address, movedIn, nxt AS movedOut, CASE WHEN nxt IS NOT NULL AND nxt_addr IS NOT NULL AND address IS NOT NULL AND nxt_addr <> address THEN false ELSE true END AS status FROM ordered
  UNION ALL SELECT * FROM address_history WHERE Id NOT IN (SELECT Id FROM touched)
)
SELECT * FROM compat
