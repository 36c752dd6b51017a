-- The missing articles whose code folds to that of a known one.
WITH folded AS (
  SELECT cod_articu, nullif(lower(regexp_replace(strip_accents(cod_articu), '[^A-Za-z0-9]', '', 'g')), '') AS form
  FROM (SELECT cod_articu FROM missing_articles UNION SELECT cod_articu FROM a_article)
)
SELECT m.cod_articu, m.n_documents, min(a.cod_articu) AS suggestion, count(*) AS n_candidates
FROM (SELECT cod_articu, count(*) AS n_documents FROM missing_articles GROUP BY ALL) m
JOIN folded f USING (cod_articu)
JOIN (SELECT * FROM folded SEMI JOIN a_article USING (cod_articu)) a USING (form)
GROUP BY ALL
