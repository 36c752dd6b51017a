-- The inserted lines, under their ids in the source.
SELECT l.id_sta20 AS source_id_sta20,
  l.* EXCLUDE (id_sta20) REPLACE (k.ncomp_in_s AS ncomp_in_s, k.id_sta14 AS id_sta14, m.id_sta11 AS id_sta11)
FROM b_doc_line l
JOIN document_key_map k ON k.tcomp_in_s = l.tcomp_in_s AND k.source_ncomp_in_s = l.ncomp_in_s
ANTI JOIN a_doc_line a ON a.tcomp_in_s = k.tcomp_in_s AND a.ncomp_in_s = k.ncomp_in_s
LEFT JOIN (SELECT cod_articu, min(id_sta11) AS id_sta11 FROM a_article GROUP BY ALL) m ON m.cod_articu = l.cod_articu
