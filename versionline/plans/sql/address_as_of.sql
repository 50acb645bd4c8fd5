WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history), f AS (
  SELECT * FROM h WHERE d <= DATE '2020-01-01' AND (e IS NULL OR e > DATE '2020-01-01')
)
SELECT Id, address, movedIn, movedOut FROM f h
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY h.d DESC, h.address DESC NULLS LAST, h.firstName DESC NULLS LAST, h.lastName DESC NULLS LAST) = 1
