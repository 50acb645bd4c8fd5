WITH hv AS (
  SELECT Id, address, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d FROM address_history WHERE CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END IS NOT NULL
), u AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS ud FROM address_updates)
SELECT Id, firstName, lastName, address, movedIn, batch_id, captured_at,
  CASE WHEN u.Id IS NULL OR u.ud IS NULL THEN 'rejected'
       WHEN NOT EXISTS (SELECT 1 FROM hv WHERE hv.Id = u.Id) THEN 'new_key'
       WHEN EXISTS (SELECT 1 FROM hv WHERE hv.Id = u.Id AND hv.address = u.address AND hv.d = u.ud) THEN 'replay'
       WHEN EXISTS (SELECT 1 FROM hv WHERE hv.Id = u.Id AND hv.address = u.address AND hv.d > u.ud) THEN 'backdate'
       WHEN u.address = (SELECT hv.address FROM hv WHERE hv.Id = u.Id AND hv.d <= u.ud
                         ORDER BY hv.d DESC, hv.address DESC NULLS LAST LIMIT 1) THEN 'restate'
       WHEN u.ud < (SELECT max(d) FROM hv WHERE hv.Id = u.Id) THEN 'late_arrival'
       ELSE 'later_move' END AS kind
FROM u
