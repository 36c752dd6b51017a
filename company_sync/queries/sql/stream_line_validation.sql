-- The source's lines whose article or warehouse the destination doesn't know.
SELECT id_sta20, tcomp_in_s, ncomp_in_s, cod_articu, cod_deposi,
  NOT EXISTS (SELECT 1 FROM a_article a WHERE a.cod_articu = l.cod_articu) AS missing_article,
  NOT EXISTS (SELECT 1 FROM a_warehouse w WHERE w.cod_sucurs = l.cod_deposi) AS missing_warehouse
FROM b_doc_line l
WHERE NOT EXISTS (SELECT 1 FROM a_article a WHERE a.cod_articu = l.cod_articu)
  OR NOT EXISTS (SELECT 1 FROM a_warehouse w WHERE w.cod_sucurs = l.cod_deposi)
