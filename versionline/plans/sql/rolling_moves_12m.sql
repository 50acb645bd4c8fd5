WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), p AS (SELECT DISTINCT Id, d FROM h WHERE d IS NOT NULL
), f AS (SELECT Id, min(d) AS fd FROM p GROUP BY Id), mv AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(*) AS n FROM p JOIN f USING (Id) WHERE d > fd GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM mv
)
SELECT month, coalesce(n, 0) AS moves,
       sum(coalesce(n, 0)) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12m
FROM cal LEFT JOIN mv ON mv.m = cal.month
