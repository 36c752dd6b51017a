-- The inserted links between orders and notes.
SELECT l.* REPLACE (n.cod_client AS cod_client)
FROM b_order_doc_link l
JOIN imported_numbers n USING (n_comp, t_comp)
ANTI JOIN a_order_doc_link a USING (n_comp, t_comp, talon_ped, nro_pedido)
