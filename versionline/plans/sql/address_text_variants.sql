WITH a AS (
  SELECT address FROM address_history WHERE address IS NOT NULL
  UNION ALL SELECT address FROM address_updates WHERE address IS NOT NULL
)
SELECT lower(trim(regexp_replace(address, '\s+', ' ', 'g'))) AS norm, count(DISTINCT address) AS variants, count(*) AS rows
FROM a GROUP BY 1 HAVING count(DISTINCT address) > 1
