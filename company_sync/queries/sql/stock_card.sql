-- The running stock after each of the destination's lines.
SELECT id_sta20, cod_articu, cod_deposi, fecha_mov,
  coalesce(if(tipo_mov = 'E', cantidad, -cantidad), 0) AS signed_quantity,
  sum(signed_quantity) OVER (PARTITION BY cod_articu, cod_deposi ORDER BY fecha_mov NULLS FIRST, id_sta20) AS saldo
FROM a_doc_line
WHERE cod_articu IS NOT NULL AND cod_deposi IS NOT NULL
