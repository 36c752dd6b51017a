-- The customers who received each lot, a copied note counting once.
SELECT m.n_partida, c.razon_soci, count(DISTINCT (h.empresa, h.tcomp_in_s, h.ncomp_in_s)) AS n_notes,
  coalesce(sum(m.cantidad), 0) AS cantidad, max(h.fecha_mov) AS last_fecha_mov
FROM all_lot_line m
JOIN all_doc_header h USING (empresa, tcomp_in_s, ncomp_in_s)
LEFT JOIN (SELECT empresa, cod_client, min(razon_soci) AS razon_soci FROM all_customer GROUP BY ALL) c
  ON c.empresa = h.empresa AND c.cod_client = h.cod_pro_cl
WHERE m.n_partida IS NOT NULL AND h.t_comp = 'REM' AND h.fecha_anu IS NULL
  AND (h.empresa = 'B' OR NOT EXISTS (
    SELECT 1 FROM b_doc_header b WHERE b.talonario = h.talonario AND b.n_comp = h.n_comp AND b.t_comp = h.t_comp
  ))
GROUP BY ALL
