WITH v AS (
  SELECT DISTINCT Id, address, d, e FROM (
    SELECT Id, address, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
  ) WHERE address IS NOT NULL AND d IS NOT NULL AND (e IS NULL OR e > d)
), days AS (
  SELECT address, d AS day FROM v UNION SELECT address, e FROM v WHERE e IS NOT NULL
), lived AS (
  SELECT days.address, days.day, count(DISTINCT v.Id) AS clients
  FROM days LEFT JOIN v ON v.address = days.address AND v.d <= days.day AND (v.e IS NULL OR v.e > days.day)
  GROUP BY ALL
), peak AS (
  SELECT address, max(clients) AS clients, arg_min(day, (-clients, day)) AS since FROM lived GROUP BY address
)
SELECT address, clients, since,
       (SELECT min(day) FROM lived WHERE lived.address = peak.address AND day > since AND lived.clients != peak.clients) AS until
FROM peak
