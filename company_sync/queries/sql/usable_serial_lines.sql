-- The serial movements of imported headers whose article and warehouse the destination knows, renumbered.
SELECT DISTINCT m.* REPLACE (k.ncomp_in_s AS ncomp_in_s)
FROM b_serial_line m
JOIN document_key_map k ON k.tcomp_in_s = m.tcomp_in_s AND k.source_ncomp_in_s = m.ncomp_in_s
SEMI JOIN a_article i ON i.cod_articu = m.cod_articu
SEMI JOIN a_warehouse w ON w.cod_sucurs = m.cod_deposi
