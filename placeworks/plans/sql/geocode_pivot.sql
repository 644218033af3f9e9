-- One location row per code from its geocoder components.
WITH g AS (
  SELECT *, comp_value IS NOT NULL AND regexp_replace(comp_value, '^\s+|\s+$', '', 'g') <> '' AS usable
  FROM geo_components),
p AS (
  SELECT code,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'country' AND usable) AS v0,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_1' AND usable) AS v1,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_2' AND usable) AS v2,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_3' AND usable) AS v3,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'administrative_area_level_4' AND usable) AS v4,
    arg_min(comp_value, pos) FILTER (WHERE comp_key = 'sublocality_level_1' AND usable) AS vs,
    arg_min(location, pos) FILTER (WHERE location IS NOT NULL) AS loc
  FROM g GROUP BY code),
c AS (
  SELECT *, CASE WHEN strpos(loc, ':') > 0
                 THEN regexp_replace(substr(loc, strpos(loc, ':') + 1), '^\s+|\s+$', '', 'g') END AS coords
  FROM p)
SELECT code,
  TRY_CAST(regexp_replace(split_part(coords, ',', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) AS latitude,
  TRY_CAST(CASE WHEN strpos(coords, ',') > 0 THEN regexp_replace(split_part(
      regexp_replace(substr(coords, strpos(coords, ',') + 1), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g') END
    AS DOUBLE) AS longitude,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v0, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv0_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v1, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv1_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v2, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv2_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v3, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv3_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(v4, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS lv4_or,
  coalesce(nullif(regexp_replace(split_part(regexp_replace(replace(replace(vs, chr(10), ' '), chr(9), '-'), '^\s+|\s+$', '', 'g'), '   ', 1), '^\s+|\s+$', '', 'g'), ''), 'N/A') AS sublocality,
  coalesce(nullif(replace(regexp_replace(string_split(regexp_replace(v1, '^\s+|\s+$', '', 'g'), chr(10))[2], '^\s+|\s+$', '', 'g'), chr(9), '-'), ''), 'N/A') AS lv1_short
FROM c
