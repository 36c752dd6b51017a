-- The inserted order texts.
SELECT t.*
FROM b_order_text t
SEMI JOIN reached_orders r ON r.talon_ped = t.talonario AND r.nro_pedido = t.n_comp
ANTI JOIN a_order_text a USING (talonario, n_comp, t_comp, n_renglon)
