SELECT address, count(DISTINCT Id) AS clients, count(*) AS rows
FROM address_history WHERE address IS NOT NULL GROUP BY address
