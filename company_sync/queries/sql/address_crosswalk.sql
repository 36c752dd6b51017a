-- Where each of the source's delivery addresses leads in the destination.
SELECT d.b_id_direccion_entrega, d.b_cod_client, d.cod_direccion_entrega, c.a_cod_client,
  min(x.id_direccion_entrega) FILTER (x.cod_cliente = c.a_cod_client) AS a_id_direccion_entrega,
  CASE
    WHEN d.b_cod_client IS NULL THEN 'no_owner'
    WHEN c.status IS NULL THEN 'customer_not_in_source'
    WHEN c.status = 'missing' THEN 'customer'
    WHEN bool_or(x.cod_cliente IS NULL) THEN 'address'
    ELSE 'deliverable'
  END AS status
FROM (
  SELECT id_direccion_entrega AS b_id_direccion_entrega, cod_cliente AS b_cod_client,
    coalesce(cod_direccion_entrega, '') AS cod_direccion_entrega
  FROM b_address
) d
LEFT JOIN customer_crosswalk c USING (b_cod_client)
LEFT JOIN b_customer b ON b.cod_client = d.b_cod_client
LEFT JOIN a_customer a USING (razon_soci)
LEFT JOIN a_address x ON x.cod_cliente = a.cod_client AND x.cod_direccion_entrega = d.cod_direccion_entrega
GROUP BY d.b_id_direccion_entrega, d.b_cod_client, d.cod_direccion_entrega, c.a_cod_client, c.status
