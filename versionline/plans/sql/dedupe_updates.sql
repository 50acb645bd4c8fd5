SELECT DISTINCT Id, firstName, lastName, address, movedIn FROM address_updates
