WITH acc AS (
  SELECT Id, firstName, lastName, address, movedIn, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d FROM address_updates
  WHERE Id IS NOT NULL AND CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END IS NOT NULL
), touched AS (SELECT DISTINCT Id FROM acc
), h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), cand AS (
  SELECT Id, firstName, lastName, address, movedIn, d, 0 AS origin FROM h WHERE Id IN (SELECT Id FROM touched) AND d IS NOT NULL
  UNION ALL SELECT Id, firstName, lastName, address, movedIn, d, 1 AS origin FROM acc
), best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY Id, d ORDER BY origin DESC, address DESC NULLS LAST,
                             firstName DESC NULLS LAST, lastName DESC NULLS LAST) = 1
), lagged AS (
  SELECT *, lag(address) OVER (PARTITION BY Id ORDER BY d) AS prev_addr,
         row_number() OVER (PARTITION BY Id ORDER BY d) AS rn
  FROM best
), surv AS (SELECT * FROM lagged WHERE rn = 1 OR address IS DISTINCT FROM prev_addr
), ends AS (
  SELECT Id, firstName, lastName, address, movedIn, lead(movedIn) OVER (PARTITION BY Id ORDER BY d) AS movedOut FROM surv
), timeline AS (
  SELECT Id, firstName, lastName, address, movedIn, movedOut, movedOut IS NULL AS status FROM ends
  UNION ALL SELECT Id, firstName, lastName, address, movedIn, movedOut, status FROM h WHERE Id IN (SELECT Id FROM touched) AND d IS NULL
  UNION ALL SELECT Id, firstName, lastName, address, movedIn, movedOut, status FROM h WHERE Id NOT IN (SELECT Id FROM touched)
), old AS (SELECT DISTINCT * FROM address_history
), new AS (SELECT DISTINCT * FROM timeline)
SELECT *, 'added' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
