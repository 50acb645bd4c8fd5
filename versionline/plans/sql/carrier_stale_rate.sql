WITH h AS (SELECT *, CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e FROM address_history
), dl AS (SELECT *, CAST(timezone('UTC', shipped_at) AS DATE) AS shipped_on FROM deliveries
), m AS (
  SELECT dl.delivery_id, h.address, h.movedIn,
         row_number() OVER (PARTITION BY dl.delivery_id ORDER BY h.d DESC, h.address DESC NULLS LAST, h.firstName DESC NULLS LAST, h.lastName DESC NULLS LAST) AS rn
  FROM dl JOIN h ON h.Id = dl.client_id AND h.d <= dl.shipped_on AND (h.e IS NULL OR h.e > dl.shipped_on)
), ad AS (
  SELECT dl.*, m.address, m.movedIn AS version_movedIn
  FROM dl LEFT JOIN m ON m.delivery_id = dl.delivery_id AND m.rn = 1
), c AS (
  SELECT carrier,
         count(*) FILTER (WHERE label_address IS NOT NULL AND address IS NOT NULL) AS compared,
         count(*) FILTER (WHERE label_address IS NOT NULL AND address IS NOT NULL
                          AND lower(trim(regexp_replace(label_address, '\s+', ' ', 'g'))) <> lower(trim(regexp_replace(address, '\s+', ' ', 'g')))) AS stale
  FROM ad GROUP BY carrier
)
SELECT carrier, compared, stale, CASE WHEN compared > 0 THEN stale / compared END AS stale_share FROM c
