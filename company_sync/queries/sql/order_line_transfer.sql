-- The inserted order lines.
SELECT l.*
FROM b_order_line l
SEMI JOIN reached_orders r USING (talon_ped, nro_pedido)
ANTI JOIN a_order_line a USING (talon_ped, nro_pedido, n_renglon)
