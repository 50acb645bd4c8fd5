SELECT * FROM address_history
WHERE Id NOT IN (SELECT Id FROM address_updates WHERE Id IS NOT NULL)
