-- The articles on the lines of imported headers.
SELECT DISTINCT l.cod_articu
FROM b_doc_line l JOIN document_key_map k ON k.tcomp_in_s = l.tcomp_in_s AND k.source_ncomp_in_s = l.ncomp_in_s
