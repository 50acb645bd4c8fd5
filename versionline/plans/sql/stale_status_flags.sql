SELECT * FROM address_history
WHERE (status AND movedOut IS NOT NULL) OR (NOT status AND movedOut IS NULL)
