WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), p AS (SELECT DISTINCT Id, d, address FROM h WHERE d IS NOT NULL
), s AS (
  SELECT *, lag(address) OVER w AS prev_addr, row_number() OVER w AS rn
  FROM p WINDOW w AS (PARTITION BY Id ORDER BY d, address NULLS FIRST)
)
SELECT Id, d AS moved_on, prev_addr AS from_address, address AS to_address
FROM s WHERE rn = 1 OR prev_addr IS DISTINCT FROM address
