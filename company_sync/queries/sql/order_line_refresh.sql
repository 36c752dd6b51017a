-- The lines of copied orders that the destination lacks or has otherwise.
WITH versions AS (
  SELECT *, count(*) OVER (PARTITION BY talon_ped, nro_pedido, n_renglon) AS n_versions
  FROM (
    SELECT DISTINCT talon_ped, nro_pedido, n_renglon, cod_articu, cant_pedid, cant_pen_d, precio
    FROM b_order_line SEMI JOIN a_order_header USING (talon_ped, nro_pedido)
    WHERE n_renglon IS NOT NULL
  )
)
SELECT b.talon_ped, b.nro_pedido, b.n_renglon, if(a.n_renglon IS NULL, 'insert', 'update') AS action,
  b.cod_articu, b.cant_pedid, b.cant_pen_d, b.precio
FROM versions b LEFT JOIN a_order_line a USING (talon_ped, nro_pedido, n_renglon)
WHERE b.n_versions = 1 AND (
  a.n_renglon IS NULL OR a.cod_articu IS DISTINCT FROM b.cod_articu OR a.cant_pedid IS DISTINCT FROM b.cant_pedid
  OR a.cant_pen_d IS DISTINCT FROM b.cant_pen_d OR a.precio IS DISTINCT FROM b.precio
)
UNION
SELECT talon_ped, nro_pedido, n_renglon, 'conflict', NULL, NULL, NULL, NULL FROM versions WHERE n_versions > 1
