-- The stock rows that the imported lines move, with these lines added on.
SELECT cod_articu, cod_deposi, s.cant_stock AS cant_stock_before, d.delta,
  (coalesce(s.cant_stock, 0) + d.delta)::DECIMAL(22, 7) AS cant_stock
FROM a_stock s
JOIN (
  SELECT cod_articu, cod_deposi, coalesce(sum(if(tipo_mov = 'E', cantidad, -cantidad)), 0) AS delta
  FROM line_transfer
  GROUP BY ALL
) d USING (cod_articu, cod_deposi)
