WITH rejected AS (
  SELECT *, trim(movedIn, ' ') AS bare FROM address_updates WHERE Id IS NULL OR CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END IS NULL
), dated AS (
  SELECT *, CASE WHEN Id IS NULL THEN NULL
                 WHEN regexp_full_match(bare, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(bare, '%d-%m-%Y')
                 WHEN regexp_full_match(bare, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(bare, '%Y-%m-%d') END AS day
  FROM rejected
)
SELECT * EXCLUDE (bare, day), strftime(day, '%d-%m-%Y') AS repaired_movedIn FROM dated
