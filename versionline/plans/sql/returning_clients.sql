WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), p AS (SELECT DISTINCT Id, d, address FROM h WHERE d IS NOT NULL AND address IS NOT NULL
), s AS (
  SELECT *, lag(address) OVER (PARTITION BY Id ORDER BY d, address) AS prev_addr,
         min(d) OVER (PARTITION BY Id, address) AS first_d
  FROM p
)
SELECT Id, count(*) AS returns FROM s
WHERE d > first_d AND prev_addr IS NOT NULL AND prev_addr <> address GROUP BY Id
