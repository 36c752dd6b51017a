-- The inserted links between order lines and delivery lines.
SELECT l.*
FROM (
  SELECT b.* REPLACE (k.ncomp_in_s AS ncomp_in_s)
  FROM b_delivery_link b
  JOIN document_key_map k ON k.tcomp_in_s = b.tcomp_in_s AND k.source_ncomp_in_s = b.ncomp_in_s
) l
ANTI JOIN a_delivery_link a USING (tcomp_in_s, ncomp_in_s, talon_ped, nro_pedido, n_reng_ped, n_rengl_s)
