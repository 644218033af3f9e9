-- Geocoder lookup per valid code: by place id when known, else by name and address.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) AS rn
    FROM place_profiles WHERE length(code) = 36)
  WHERE rn = 1)
SELECT code,
       CASE WHEN place_id IS NOT NULL AND place_id <> '' THEN 'place_id' ELSE 'name_address' END AS method,
       CASE WHEN place_id IS NOT NULL AND place_id <> '' THEN place_id
            ELSE coalesce(orignalname, '') || ' ' || coalesce(fulladdress, '') END AS query
FROM latest
