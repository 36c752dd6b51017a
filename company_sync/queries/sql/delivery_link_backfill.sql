-- The source's links that the destination's copy of their note lacks.
WITH alone AS (
  SELECT * FROM all_doc_header WHERE t_comp = 'REM' QUALIFY count(*) OVER (PARTITION BY empresa, talonario, n_comp) = 1
)
SELECT l.* REPLACE (a.tcomp_in_s AS tcomp_in_s, a.ncomp_in_s AS ncomp_in_s)
FROM b_delivery_link l
JOIN alone b ON b.empresa = 'B' AND b.tcomp_in_s = l.tcomp_in_s AND b.ncomp_in_s = l.ncomp_in_s
JOIN alone a ON a.empresa = 'A' AND a.talonario = b.talonario AND a.n_comp = b.n_comp
WHERE NOT EXISTS (
  SELECT 1 FROM a_delivery_link x
  WHERE x.tcomp_in_s = a.tcomp_in_s AND x.ncomp_in_s = a.ncomp_in_s
    AND x.talon_ped IS NOT DISTINCT FROM l.talon_ped AND x.nro_pedido IS NOT DISTINCT FROM l.nro_pedido
    AND x.n_reng_ped IS NOT DISTINCT FROM l.n_reng_ped AND x.n_rengl_s IS NOT DISTINCT FROM l.n_rengl_s
)
