WITH dated AS (
  SELECT *, CASE WHEN strpos(address, ',') > 0 THEN trim(split_part(address, ',', 2)) END AS place FROM (
    SELECT DISTINCT Id, address, movedIn, movedOut, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
  ) WHERE d IS NOT NULL AND (e IS NULL OR e >= d)
), stay AS (
  SELECT place, e IS NOT NULL AS ended, coalesce(e, (SELECT max(d) FROM dated)) - d AS days FROM dated
), ends AS (
  SELECT place, days, count(*) AS ended FROM stay WHERE ended GROUP BY place, days
), risk AS (
  SELECT *, (SELECT count(*) FROM stay s WHERE s.place IS NOT DISTINCT FROM ends.place AND s.days >= ends.days) AS at_risk FROM ends
)
SELECT place, days::INT AS days, at_risk, ended, list_reduce(list(1 - ended / at_risk) OVER (PARTITION BY place ORDER BY days), lambda a, b: a * b) AS survival FROM risk
