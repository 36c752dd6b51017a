-- The serials that the destination has moved without a master row.
SELECT m.*,
  if(
    EXISTS (
      SELECT 1 FROM b_serial b WHERE b.n_partida = m.n_partida AND b.n_serie = m.n_serie AND b.cod_articu = m.cod_articu
    ),
    'copy', 'not_in_source'
  ) AS action
FROM (SELECT n_partida, n_serie, cod_articu, count(*) AS n_movements FROM a_serial_line GROUP BY ALL) m
ANTI JOIN a_serial a USING (n_partida, n_serie, cod_articu)
WHERE m.n_partida IS NOT NULL AND m.n_serie IS NOT NULL AND m.cod_articu IS NOT NULL
