SELECT Id, count(*) FILTER (WHERE status) AS current_rows
FROM (SELECT DISTINCT * FROM address_history) GROUP BY Id HAVING count(*) FILTER (WHERE status) <> 1
