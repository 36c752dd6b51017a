-- The last line of each serial number.
SELECT empresa, cod_articu, n_serie, count(*) OVER (PARTITION BY empresa, cod_articu, n_serie) AS n_lines,
  id_sta20, cod_deposi, fecha_mov, coalesce(tipo_mov = 'E', false) AS in_stock
FROM (
  SELECT DISTINCT s.empresa, s.cod_articu, s.n_serie, l.id_sta20, l.cod_deposi, l.fecha_mov, l.tipo_mov
  FROM all_serial_line s JOIN all_doc_line l USING (empresa, tcomp_in_s, ncomp_in_s, n_rengl_s)
  WHERE s.cod_articu IS NOT NULL AND s.n_serie IS NOT NULL
)
QUALIFY row_number()
  OVER (PARTITION BY empresa, cod_articu, n_serie ORDER BY fecha_mov DESC NULLS LAST, id_sta20 DESC) = 1
