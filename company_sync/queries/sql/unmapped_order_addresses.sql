-- The inserted orders whose address id isn't their customer's in the destination.
SELECT o.*,
  if(EXISTS (SELECT 1 FROM a_address a WHERE a.id_direccion_entrega = o.id_direccion_entrega),
    'other_customer', 'absent') AS problem,
  (
    SELECT min(a.id_direccion_entrega)
    FROM a_address a JOIN b_address b USING (cod_direccion_entrega)
    WHERE a.cod_cliente = o.cod_client AND b.id_direccion_entrega = o.id_direccion_entrega
  ) AS proposed_id
FROM (SELECT DISTINCT talon_ped, nro_pedido, id_direccion_entrega, cod_client FROM order_transfer) o
ANTI JOIN a_address own ON own.id_direccion_entrega = o.id_direccion_entrega AND own.cod_cliente = o.cod_client
WHERE o.id_direccion_entrega IS NOT NULL
