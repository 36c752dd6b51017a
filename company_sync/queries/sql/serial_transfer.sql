-- The inserted serial numbers.
SELECT DISTINCT s.*
FROM b_serial s
SEMI JOIN usable_serial_lines m USING (n_partida, n_serie, cod_articu)
ANTI JOIN a_serial a USING (n_partida, n_serie, cod_articu)
