-- Check-in and check-out times of open places whose latest hours text holds just two times.
WITH latest AS (
  SELECT code, arg_max(struct_pack(hours := hours, closed := closed_label), fetched_at) AS r
  FROM place_profiles WHERE length(code) = 36 GROUP BY code),
t AS (
  SELECT code, regexp_extract(regexp_replace(replace(r.hours, '. Hide open hours for the week', ''), '^\s+|\s+$', '', 'g'),
    '^(\d{1,2}):(\d\d)( [AaPp][Mm])? - (\d{1,2}):(\d\d)( [AaPp][Mm])?$', ['h1', 'm1', 'p1', 'h2', 'm2', 'p2']) AS x
  FROM latest WHERE r.closed IS NULL AND r.hours IS NOT NULL),
n AS (
  SELECT code, x, CAST(x.h1 AS INT) AS h1, CAST(x.h2 AS INT) AS h2, upper(trim(x.p1)) AS p1, upper(trim(x.p2)) AS p2
  FROM t WHERE x.h1 <> '' AND CAST(x.m1 AS INT) < 60 AND CAST(x.m2 AS INT) < 60)
SELECT code,
  printf('%02d:%s', CASE p1 WHEN '' THEN h1 WHEN 'AM' THEN h1 % 12 ELSE h1 % 12 + 12 END, x.m1) AS check_in,
  printf('%02d:%s', CASE p2 WHEN '' THEN h2 WHEN 'AM' THEN h2 % 12 ELSE h2 % 12 + 12 END, x.m2) AS check_out
FROM n
WHERE (CASE WHEN p1 = '' THEN h1 < 24 ELSE h1 BETWEEN 1 AND 12 END) AND (CASE WHEN p2 = '' THEN h2 < 24 ELSE h2 BETWEEN 1 AND 12 END)
