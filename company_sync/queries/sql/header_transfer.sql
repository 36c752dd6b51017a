-- The inserted headers.
SELECT h.* REPLACE (
  k.id_sta14 AS id_sta14, k.ncomp_in_s AS ncomp_in_s,
  r.cod_client AS cod_pro_cl, r.id_direccion_entrega AS id_direccion_entrega
)
FROM b_doc_header h
JOIN document_key_map k ON k.tcomp_in_s = h.tcomp_in_s AND k.source_ncomp_in_s = h.ncomp_in_s
LEFT JOIN resolved_addresses r ON r.talonario = h.talonario AND r.n_comp = h.n_comp AND r.t_comp = h.t_comp
