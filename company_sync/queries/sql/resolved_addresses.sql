-- The destination's address for each document with a customer.
SELECT r.talonario, r.n_comp, r.t_comp, r.cod_client,
  min(a.id_direccion_entrega) AS id_direccion_entrega, count(DISTINCT a.id_direccion_entrega) AS n_matches
FROM resolved_customers r
JOIN pending_headers h USING (talonario, n_comp, t_comp)
LEFT JOIN b_address d ON d.id_direccion_entrega = h.id_direccion_entrega
LEFT JOIN a_address a
  ON a.cod_cliente = r.cod_client AND a.cod_direccion_entrega = coalesce(d.cod_direccion_entrega, '')
GROUP BY ALL
