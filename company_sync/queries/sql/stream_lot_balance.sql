-- The balance per article, warehouse and lot of the destination's own movements.
SELECT m.cod_articu, m.cod_deposi, m.n_partida, sum(if(l.tipo_mov = 'E', m.cantidad, -m.cantidad)) AS saldo
FROM a_lot_line m JOIN a_doc_line l USING (tcomp_in_s, ncomp_in_s, n_rengl_s)
WHERE m.cod_articu IS NOT NULL AND m.cod_deposi IS NOT NULL AND m.n_partida IS NOT NULL
GROUP BY ALL
