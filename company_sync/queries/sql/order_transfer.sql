-- The inserted order headers.
SELECT o.* REPLACE (r.cod_client AS cod_client)
FROM b_order_header o
JOIN reached_orders r USING (talon_ped, nro_pedido)
ANTI JOIN a_order_header a USING (talon_ped, nro_pedido)
