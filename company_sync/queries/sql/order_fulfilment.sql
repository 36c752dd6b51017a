-- What was ordered and what each company shows as delivered, per order line.
WITH ordered_lines AS (
  SELECT nro_pedido, n_renglon, max(cant_pedid) AS ordered
  FROM b_order_line
  WHERE talon_ped = 105 AND nro_pedido IS NOT NULL AND n_renglon IS NOT NULL
  GROUP BY ALL
), deliveries AS (
  SELECT DISTINCT empresa, nro_pedido, n_reng_ped AS n_renglon, tcomp_in_s, ncomp_in_s, n_rengl_s, cant_rem
  FROM all_delivery_link
  WHERE talon_ped = 105
)
SELECT nro_pedido, n_renglon, ordered,
  coalesce(sum(cant_rem) FILTER (empresa = 'B'), 0) AS delivered_b,
  coalesce(sum(cant_rem) FILTER (empresa = 'A'), 0) AS delivered_a,
  CASE WHEN ordered IS NULL THEN 'unknown' WHEN delivered_b = ordered THEN 'complete'
    WHEN delivered_b > ordered THEN 'over' WHEN delivered_b = 0 THEN 'open' ELSE 'partial' END AS status
FROM ordered_lines LEFT JOIN deliveries USING (nro_pedido, n_renglon)
GROUP BY nro_pedido, n_renglon, ordered
