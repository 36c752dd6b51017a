-- The inserted lots.
SELECT DISTINCT l.* REPLACE (r.id_sta14 AS id_sta14, NULL::BIGINT AS id_cpa01, NULL::BIGINT AS id_sta13)
FROM b_lot l
JOIN (
  SELECT m.n_partida, min(k.id_sta14) AS id_sta14
  FROM b_lot_line m
  JOIN document_key_map k ON k.tcomp_in_s = m.tcomp_in_s AND k.source_ncomp_in_s = m.ncomp_in_s
  JOIN a_warehouse w ON w.cod_sucurs = m.cod_deposi
  GROUP BY ALL
) r ON r.n_partida = l.n_partida
ANTI JOIN a_lot a ON a.n_partida = l.n_partida
