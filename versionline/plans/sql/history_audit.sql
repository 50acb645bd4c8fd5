WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history), dc AS (
  SELECT Id, count(*) AS n FROM (SELECT DISTINCT * FROM address_history) GROUP BY Id
)
SELECT h.Id, count(*) AS versions,
       count(*) FILTER (WHERE status) AS current_rows,
       count(*) FILTER (WHERE movedOut IS NULL) AS open_rows,
       count(*) FILTER (WHERE d IS NULL) AS bad_dates,
       count(*) - any_value(dc.n) AS copies
FROM h JOIN dc USING (Id) GROUP BY h.Id
