WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e
  FROM (SELECT DISTINCT Id, address, movedIn, movedOut FROM address_history)
), dl AS (SELECT *, CAST(timezone('UTC', shipped_at) AS DATE) AS shipped_on FROM deliveries)
SELECT s.Id, s.address, s.movedIn, s.movedOut, count(dl.delivery_id) AS deliveries,
       coalesce(sum(dl.fee), 0) AS fee_total
FROM s LEFT JOIN dl ON dl.client_id = s.Id AND dl.shipped_on >= s.d AND (s.e IS NULL OR dl.shipped_on < s.e)
WHERE s.d IS NOT NULL
GROUP BY s.Id, s.address, s.movedIn, s.movedOut
