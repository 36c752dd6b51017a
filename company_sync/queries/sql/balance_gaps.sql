-- The balances that update no row.
SELECT *, if(saldo IS NULL, 'null_balance', 'no_stock_row') AS reason
FROM (
  SELECT 'stock' AS kind, cod_articu, cod_deposi, NULL::VARCHAR AS n_partida, saldo
  FROM stock_balance b
  WHERE saldo IS NULL
    OR NOT EXISTS (SELECT 1 FROM a_stock s WHERE s.cod_articu = b.cod_articu AND s.cod_deposi = b.cod_deposi)
  UNION ALL
  SELECT 'lot_stock', cod_articu, cod_deposi, n_partida, saldo
  FROM lot_balance b
  WHERE saldo IS NULL OR NOT EXISTS (
    SELECT 1 FROM a_lot_stock s
    WHERE s.cod_articu = b.cod_articu AND s.cod_deposi = b.cod_deposi AND s.n_partida = b.n_partida
  )
)
