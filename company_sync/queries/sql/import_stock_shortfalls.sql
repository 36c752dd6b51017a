-- The imported headers that take goods out and leave the stock below zero.
SELECT k.tcomp_in_s, k.source_ncomp_in_s, k.n_comp, d.cod_articu, d.cod_deposi, d.delta,
  coalesce(b.saldo, 0)
    + sum(d.delta) OVER (PARTITION BY d.cod_articu, d.cod_deposi ORDER BY k.tcomp_in_s, k.source_ncomp_in_s)
    AS saldo_after
FROM (
  SELECT id_sta14, cod_articu, cod_deposi, coalesce(sum(if(tipo_mov = 'E', cantidad, -cantidad)), 0) AS delta
  FROM line_transfer
  GROUP BY ALL
) d
JOIN document_key_map k USING (id_sta14)
LEFT JOIN stream_stock_balance b USING (cod_articu, cod_deposi)
QUALIFY d.delta < 0 AND saldo_after < 0
