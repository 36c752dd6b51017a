-- The address codes that the customers matched to each pending document lack.
SELECT DISTINCT h.talonario, h.n_comp, h.t_comp, a.cod_client,
  coalesce(d.cod_direccion_entrega, '') AS cod_direccion_entrega
FROM pending_headers h
ANTI JOIN missing_customers m USING (talonario, n_comp, t_comp)
JOIN b_customer b ON b.cod_client = h.cod_pro_cl
JOIN a_customer a ON a.razon_soci = b.razon_soci
LEFT JOIN b_address d ON d.id_direccion_entrega = h.id_direccion_entrega
WHERE NOT EXISTS (
  SELECT 1 FROM a_address x
  WHERE x.cod_cliente = a.cod_client AND x.cod_direccion_entrega = coalesce(d.cod_direccion_entrega, '')
)
