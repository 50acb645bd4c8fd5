WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history), v AS (
  SELECT Id, count(DISTINCT d) AS versions FROM h WHERE d IS NOT NULL GROUP BY Id
)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, Id) AS INTEGER) AS rank, Id, versions
FROM v QUALIFY rank <= 100
