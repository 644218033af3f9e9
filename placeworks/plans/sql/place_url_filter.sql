-- Distinct (code, map_url) of valid codes, usable when the URL contains data=!.
SELECT DISTINCT code, map_url, coalesce(contains(map_url, 'data=!'), false) AS usable
FROM place_profiles WHERE length(code) = 36
