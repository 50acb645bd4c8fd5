WITH u AS (SELECT DISTINCT Id, firstName, lastName, address, movedIn FROM address_updates)
SELECT Id, firstName, lastName, address, movedIn FROM u
UNION
SELECT Id, firstName, lastName, address, movedIn FROM address_history WHERE Id IN (SELECT Id FROM u WHERE Id IS NOT NULL)
