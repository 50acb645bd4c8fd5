WITH bare AS (SELECT Id, firstName, lastName, address, trim(movedIn, ' ') AS t FROM address_history WHERE Id IS NOT NULL
), moves AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(t, '%d-%m-%Y')
                      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d') END AS DATE) AS d
  FROM bare
), best AS (
  SELECT * FROM moves WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, d ORDER BY address DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST) = 1
), lagged AS (
  SELECT *, lag(address) OVER same AS before, row_number() OVER same AS n FROM best WINDOW same AS (PARTITION BY Id ORDER BY d)
), stays AS (
  SELECT *, lead(d) OVER (PARTITION BY Id ORDER BY d) AS next FROM lagged WHERE n = 1 OR address IS DISTINCT FROM before
)
SELECT Id, firstName, lastName, address, strftime(d, '%d-%m-%Y') AS movedIn, strftime(next, '%d-%m-%Y') AS movedOut, next IS NULL AS status FROM stays
