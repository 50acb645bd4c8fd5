SELECT text, CASE WHEN regexp_full_match(text, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(text, '%d-%m-%Y') AS DATE) END AS parsed FROM (
  SELECT movedIn AS text FROM address_history
  UNION SELECT movedOut FROM address_history
  UNION SELECT movedIn FROM address_updates
) WHERE text IS NOT NULL
