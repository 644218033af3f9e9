-- Feed reviews in the detailed layout with cleaned numbers and empty translations NULL.
WITH n AS (
  SELECT *,
    coalesce(TRY_CAST(replace(nullif(regexp_extract(rating_label, '(\d+([.,]\d+)?)', 1), ''), ',', '.') AS DOUBLE), 0.0) AS r,
    regexp_extract_all(replace(replace(reviewer_meta, ',', ''), '.', ''), '\d+') AS runs
  FROM review_feed),
dt AS (
  SELECT *,
    CASE WHEN lang = 'pt'
         THEN regexp_extract(relative_date, '(?i)^(\d+|uma?) (segundo|minuto|hora|dia|semana|mês|meses|ano)s? atrás$', 1)
         ELSE regexp_extract(relative_date, '(?i)^(\d+|an?) (second|minute|hour|day|week|month|year)s? ago$', 1) END AS k0,
    lower(CASE WHEN lang = 'pt'
         THEN regexp_extract(relative_date, '(?i)^(\d+|uma?) (segundo|minuto|hora|dia|semana|mês|meses|ano)s? atrás$', 2)
         ELSE regexp_extract(relative_date, '(?i)^(\d+|an?) (second|minute|hour|day|week|month|year)s? ago$', 2) END) AS w
  FROM n),
a AS (SELECT *, CASE WHEN regexp_matches(k0, '^\d+$') THEN CAST(k0 AS INTEGER) ELSE 1 END AS k FROM dt)
SELECT review_id, fetched_at, CAST(trunc(r) AS INTEGER) AS rating, review_text, relative_date AS published_at,
  CASE WHEN w IN ('second', 'segundo') THEN fetched_at - to_seconds(k)
       WHEN w IN ('minute', 'minuto') THEN fetched_at - to_minutes(k)
       WHEN w IN ('hour', 'hora') THEN fetched_at - to_hours(k)
       WHEN w IN ('day', 'dia') THEN fetched_at - to_days(k)
       WHEN w IN ('week', 'semana') THEN fetched_at - to_days(7 * k)
       WHEN w IN ('month', 'mês', 'meses') THEN fetched_at - to_months(k)
       WHEN w IN ('year', 'ano') THEN fetched_at - to_months(12 * k) END AS published_at_date,
  owner_reply AS response_from_owner_text, CAST(NULL AS VARCHAR) AS response_from_owner_ago,
  CAST(NULL AS TIMESTAMP) AS response_from_owner_date,
  CASE WHEN likes < 0 THEN 0 ELSE likes END AS review_likes_count,
  nullif(TRY_CAST(runs[1] AS INTEGER), 0) AS total_number_of_reviews_by_reviewer,
  nullif(TRY_CAST(runs[2] AS INTEGER), 0) AS total_number_of_photos_by_reviewer,
  coalesce(contains(lower(reviewer_meta), 'local '), false) AS is_local_guide,
  nullif(review_translated, '') AS review_translated_text,
  nullif(owner_reply_translated, '') AS response_from_owner_translated_text
FROM a
