WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), y AS (SELECT CAST(range AS INTEGER) AS year, make_date(CAST(range AS INTEGER), 12, 31) AS dd FROM range(2000, 2026)
), f AS (
  SELECT y.year, h.* FROM y JOIN h ON h.d <= y.dd AND (h.e IS NULL OR h.e > y.dd)
), best AS (
  SELECT * FROM f h
  QUALIFY row_number() OVER (PARTITION BY Id, year ORDER BY h.d DESC, h.address DESC NULLS LAST, h.firstName DESC NULLS LAST, h.lastName DESC NULLS LAST) = 1
)
SELECT year, CASE WHEN strpos(address, ',') > 0 THEN trim(split_part(address, ',', 2)) END AS place, count(*) AS residents FROM best GROUP BY 1, 2
