WITH c AS (
  SELECT Id, firstName, lastName, address, movedIn, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, 0 AS origin FROM address_history
  WHERE status AND CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END IS NOT NULL
  UNION ALL
  SELECT Id, firstName, lastName, address, movedIn, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, 1 AS origin FROM address_updates
  WHERE Id IS NOT NULL AND CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END IS NOT NULL
)
SELECT Id, firstName, lastName, address, movedIn FROM c
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY d DESC, origin DESC, address DESC NULLS LAST,
                           firstName DESC NULLS LAST, lastName DESC NULLS LAST) = 1
