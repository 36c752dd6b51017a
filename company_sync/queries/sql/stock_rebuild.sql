-- What the history says of each article and warehouse, against what is stored.
SELECT cod_articu, cod_deposi, max(s.cant_stock) AS stored_quantity, coalesce(max(b.saldo), 0) AS saldo,
  CASE
    WHEN count(s.cod_articu) = 0 THEN 'insert'
    WHEN bool_and(s.cant_stock IS NOT DISTINCT FROM coalesce(b.saldo, 0)) THEN 'keep'
    ELSE 'update'
  END AS action
FROM stream_stock_balance b FULL JOIN a_stock s USING (cod_articu, cod_deposi)
WHERE cod_articu IS NOT NULL AND cod_deposi IS NOT NULL
GROUP BY 1, 2
