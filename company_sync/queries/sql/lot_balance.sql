-- The balance per warehouse and lot of each touched article.
SELECT m.cod_articu, m.cod_deposi, m.n_partida, sum(if(l.tipo_mov = 'E', m.cantidad, -m.cantidad)) AS saldo
FROM (SELECT * FROM a_lot_line UNION ALL BY NAME SELECT * FROM lot_line_transfer) m
SEMI JOIN touched_articles t USING (cod_articu)
JOIN lines_after_import l USING (tcomp_in_s, ncomp_in_s, n_rengl_s)
GROUP BY ALL
