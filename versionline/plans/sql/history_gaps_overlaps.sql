WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM (SELECT DISTINCT * FROM address_history)
), s AS (
  SELECT *, lead(movedIn) OVER w AS nxt, lead(d) OVER w AS nd FROM r WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY Id ORDER BY d, e NULLS LAST, address NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST,
               movedOut NULLS FIRST, status NULLS FIRST)
)
SELECT Id, movedIn, movedOut, nxt AS next_movedIn,
       CASE WHEN movedOut IS NULL THEN 'open' WHEN e IS NULL THEN 'bad_end'
            WHEN e < nd THEN 'gap' ELSE 'overlap' END AS kind
FROM s WHERE nxt IS NOT NULL AND movedOut IS DISTINCT FROM nxt
