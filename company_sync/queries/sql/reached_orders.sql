-- The orders behind imported documents, with the customer of the first of them.
SELECT l.talon_ped, l.nro_pedido, arg_min(n.cod_client, n.id_sta14) AS cod_client
FROM b_order_doc_link l JOIN imported_numbers n USING (n_comp, t_comp)
GROUP BY ALL
