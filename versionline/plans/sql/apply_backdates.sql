WITH u AS (SELECT DISTINCT Id, firstName, lastName, address, movedIn FROM address_updates
), hd AS (SELECT DISTINCT * FROM address_history
), bd AS (
  SELECT u.* FROM u JOIN hd ON u.Id = hd.Id AND u.address = hd.address
  WHERE CASE WHEN regexp_full_match(u.movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(u.movedIn, '%d-%m-%Y') AS DATE) END <= CASE WHEN regexp_full_match(hd.movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(hd.movedIn, '%d-%m-%Y') AS DATE) END
), cand AS (
  SELECT Id, firstName, lastName, address, movedIn FROM u
  UNION
  SELECT Id, firstName, lastName, address, movedIn FROM address_history WHERE Id IN (SELECT Id FROM u WHERE Id IS NOT NULL)
)
SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM bd WHERE bd.Id = c.Id)
UNION ALL SELECT * FROM bd
