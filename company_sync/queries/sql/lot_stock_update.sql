-- The lot stock table after the run.
SELECT cod_articu, cod_deposi, n_partida, s.cantidad AS cantidad_before,
  coalesce(b.saldo, s.cantidad)::DECIMAL(22, 7) AS cantidad, b.saldo IS NOT NULL AS updated
FROM a_lot_stock s LEFT JOIN lot_balance b USING (cod_articu, cod_deposi, n_partida)
