-- Weekly hours of each valid code's latest open profile as one row per weekday and range.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) AS rn
    FROM place_profiles WHERE length(code) = 36)
  WHERE rn = 1),
h AS (
  SELECT code, orignalname, string_split(replace(hours, '. Hide open hours for the week', ''), '; ') AS entries
  FROM latest WHERE hours IS NOT NULL AND closed_label IS NULL),
single AS (
  SELECT code, orignalname, entries[1] AS e,
         regexp_extract_all(entries[1], '\d{1,2}:\d{2}') AS t,
         regexp_extract_all(entries[1], '\b(AM|PM)\b') AS m
  FROM h WHERE len(entries) = 1 AND contains(entries[1], '-')),
single_rows AS (
  SELECT code, orignalname, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
           AS day, '00:01' AS oh, 'AM' AS ot, '23:59' AS ch, 'PM' AS ct
  FROM single WHERE contains(e, 'Open 24 hours')
  UNION ALL
  SELECT code, orignalname,
    unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']) AS day,
    lpad(CAST(CASE WHEN CAST(split_part(t[1], ':', 1) AS INTEGER) % 12 = 0 THEN 12
                   ELSE CAST(split_part(t[1], ':', 1) AS INTEGER) % 12 END AS VARCHAR), 2, '0')
      || ':' || split_part(t[1], ':', 2) AS oh,
    CASE WHEN len(m) = 0 THEN CASE WHEN CAST(split_part(t[1], ':', 1) AS INTEGER) >= 12 THEN 'PM' ELSE 'AM' END
         ELSE m[1] END AS ot,
    lpad(CAST(CASE WHEN CAST(split_part(t[2], ':', 1) AS INTEGER) % 12 = 0 THEN 12
                   ELSE CAST(split_part(t[2], ':', 1) AS INTEGER) % 12 END AS VARCHAR), 2, '0')
      || ':' || split_part(t[2], ':', 2) AS ch,
    CASE WHEN len(m) = 0 THEN CASE WHEN CAST(split_part(t[2], ':', 1) AS INTEGER) >= 12 THEN 'PM' ELSE 'AM' END
         ELSE coalesce(m[2], m[1]) END AS ct
  FROM single
  WHERE NOT contains(e, 'Open 24 hours') AND len(t) = 2
    AND CAST(split_part(t[1], ':', 1) AS INTEGER) <= 23 AND CAST(split_part(t[1], ':', 2) AS INTEGER) <= 59
    AND CAST(split_part(t[2], ':', 1) AS INTEGER) <= 23 AND CAST(split_part(t[2], ':', 2) AS INTEGER) <= 59),
days AS (
  SELECT code, orignalname, unnest(entries) AS e, generate_subscripts(entries, 1) AS i
  FROM h WHERE NOT (len(entries) = 1 AND contains(entries[1], '-'))),
parsed AS (
  SELECT code, orignalname, i,
    split_part(regexp_replace(regexp_extract(e, '^([^,]+),', 1), '^\s+|\s+$', '', 'g'), ' ', 1) AS day,
    regexp_replace(regexp_extract(e, '^[^,]+,(.+)$', 1), '^\s+|\s+$', '', 'g') AS tm
  FROM days WHERE regexp_matches(e, '^[^,]+,\s*\S')),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code, day ORDER BY i DESC) AS last_first FROM parsed
    WHERE day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'))
  WHERE last_first = 1),
ranges AS (
  SELECT code, orignalname, day, unnest(string_split(tm, ', ')) AS r FROM kept WHERE NOT contains(tm, 'Open 24 hours')),
rt AS (
  SELECT *, regexp_extract_all(r, '\d{1,2}(?::\d{2})?') AS t, regexp_extract_all(r, '\b(AM|PM)\b') AS m FROM ranges),
ok AS (
  SELECT *, split_part(t[1], ':', 1) AS h1, coalesce(nullif(split_part(t[1], ':', 2), ''), '00') AS m1,
            split_part(t[2], ':', 1) AS h2, coalesce(nullif(split_part(t[2], ':', 2), ''), '00') AS m2
  FROM rt WHERE len(t) = 2)
SELECT code, day, oh AS openingHour, ot AS openingType, ch AS closingHour, ct AS closingType, orignalname
FROM single_rows
UNION ALL
SELECT code, day, '00:01', 'AM', '23:59', 'PM', orignalname FROM kept WHERE contains(tm, 'Open 24 hours')
UNION ALL
SELECT code, day, lpad(h1, 2, '0') || ':' || m1, coalesce(m[1], 'AM'), lpad(h2, 2, '0') || ':' || m2,
       coalesce(m[2], m[1], 'AM'), orignalname
FROM ok
WHERE CAST(h1 AS INTEGER) BETWEEN 1 AND 12 AND CAST(m1 AS INTEGER) <= 59
  AND CAST(h2 AS INTEGER) BETWEEN 1 AND 12 AND CAST(m2 AS INTEGER) <= 59
