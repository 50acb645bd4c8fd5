WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history), a AS (
  SELECT place, count(*) AS arrivals FROM (
    SELECT DISTINCT Id, CASE WHEN strpos(address, ',') > 0 THEN trim(split_part(address, ',', 2)) END AS place, d FROM h WHERE d IS NOT NULL
  ) WHERE place IS NOT NULL GROUP BY place
)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, place ASC) AS INTEGER) AS rank, place, arrivals
FROM a QUALIFY rank <= 20
