WITH s AS (
  SELECT *, e - d AS days, CASE WHEN strpos(address, ',') > 0 THEN trim(split_part(address, ',', 2)) END AS place FROM (
    SELECT DISTINCT Id, address, movedIn, movedOut, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
  ) WHERE d IS NOT NULL AND e IS NOT NULL AND e >= d
)
SELECT place, count(*) AS stays, avg(days) AS avg_days FROM s GROUP BY place
