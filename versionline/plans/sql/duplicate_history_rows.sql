SELECT *, count(*) AS copies FROM address_history GROUP BY ALL HAVING count(*) >= 2
