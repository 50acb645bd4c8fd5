WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), o AS (
  SELECT *, row_number() OVER w AS rn, lag(address) OVER w AS prev_addr FROM h WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY Id ORDER BY d, address NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST, movedOut NULLS FIRST, status NULLS FIRST)
), g AS (
  SELECT *, sum(CASE WHEN rn > 1 AND prev_addr IS NOT DISTINCT FROM address THEN 0 ELSE 1 END)
            OVER (PARTITION BY Id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM o
), runs AS (
  SELECT Id, grp, arg_min(firstName, rn) AS fn, arg_min(lastName, rn) AS ln, arg_min(address, rn) AS ad,
         arg_min(movedIn, rn) AS mi, arg_max(movedOut, rn) AS mo, arg_max(status, rn) AS st,
         min(rn) AS r0, max(rn) AS r1
  FROM g GROUP BY Id, grp
)
SELECT g.Id, f.firstName, f.lastName, f.address, f.movedIn, l.movedOut, l.status
FROM runs g JOIN o f ON f.Id = g.Id AND f.rn = g.r0 JOIN o l ON l.Id = g.Id AND l.rn = g.r1
UNION ALL
SELECT Id, firstName, lastName, address, movedIn, movedOut, status FROM h WHERE d IS NULL
