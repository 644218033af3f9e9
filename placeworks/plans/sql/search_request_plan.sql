-- Fetcher work list: form-encoded query, language, map viewport and the zoom-without-geo error.
SELECT term_id, replace(url_encode(query), '%20', '+') AS query_encoded, coalesce(lang, 'en') AS lang,
  CASE WHEN geo IS NULL THEN NULL WHEN zoom IS NOT NULL THEN '@' || geo || ',' || zoom || 'z' ELSE '@' || geo END
    AS viewport,
  CASE WHEN zoom IS NOT NULL AND geo IS NULL THEN 'zoom_without_geo' END AS error
FROM search_terms
