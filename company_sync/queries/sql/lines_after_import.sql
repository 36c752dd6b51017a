-- The destination's lines once the run is published.
SELECT tcomp_in_s, ncomp_in_s, n_rengl_s, cod_articu, cod_deposi, tipo_mov, cantidad FROM a_doc_line
UNION ALL
SELECT tcomp_in_s, ncomp_in_s, n_rengl_s, cod_articu, cod_deposi, tipo_mov, cantidad FROM line_transfer
