-- The balance per article and warehouse of the destination's own lines.
SELECT cod_articu, cod_deposi, sum(if(tipo_mov = 'E', cantidad, -cantidad)) AS saldo,
  count(*) AS n_movements, max(fecha_mov) AS last_fecha_mov
FROM a_doc_line
WHERE cod_articu IS NOT NULL AND cod_deposi IS NOT NULL
GROUP BY ALL
