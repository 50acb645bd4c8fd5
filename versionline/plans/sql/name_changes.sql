SELECT Id, count(*) AS name_variants FROM (
  SELECT DISTINCT Id, firstName, lastName FROM (
    SELECT Id, firstName, lastName FROM address_history
    UNION ALL SELECT Id, firstName, lastName FROM address_updates
  ) WHERE Id IS NOT NULL
) GROUP BY Id HAVING count(*) >= 2
