-- The stock table after the run.
SELECT cod_articu, cod_deposi, s.cant_stock AS cant_stock_before,
  coalesce(b.saldo, s.cant_stock)::DECIMAL(22, 7) AS cant_stock, b.saldo IS NOT NULL AS updated
FROM a_stock s LEFT JOIN stock_balance b USING (cod_articu, cod_deposi)
