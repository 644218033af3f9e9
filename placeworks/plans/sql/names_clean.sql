-- Place names without decorative symbols and emoji; flagged when a So or Lo character remains.
WITH n AS (
  SELECT code, fetched_at, orignalname,
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(replace(regexp_replace(orignalname, '[®°™]', '', 'g'), '№', 'No'),
                         '[⭐★☆✨ºª]|⚓\x{FE0F}|☀\x{FE0F}', '', 'g'),
          '[\x{1F300}-\x{1F5FF}\x{1F600}-\x{1F64F}\x{1F680}-\x{1F77F}\x{1F900}-\x{1F9FF}]', '', 'g'),
        '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2,}', ' ', 'g'),
      '^[\s\x{85}\x{A0}\x{3000}]+|[\s\x{85}\x{A0}\x{3000}]+$', '', 'g') AS name_clean
  FROM place_profiles WHERE orignalname IS NOT NULL)
SELECT code, fetched_at, orignalname, name_clean, regexp_matches(name_clean, '[\p{So}\p{Lo}]') AS flagged FROM n
