WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), p AS (SELECT DISTINCT Id, d FROM h WHERE d IS NOT NULL
), f AS (SELECT Id, min(d) AS fd FROM p GROUP BY Id)
SELECT CAST(year(d) AS INTEGER) AS year,
       CAST(sum(CASE WHEN d = fd THEN 1 ELSE 0 END) AS BIGINT) AS arrivals,
       CAST(sum(CASE WHEN d > fd THEN 1 ELSE 0 END) AS BIGINT) AS moves
FROM p JOIN f USING (Id) GROUP BY 1
