-- The master records that each pending document lacks.
SELECT talonario, n_comp, t_comp, error_code AS item_type, item FROM missing_items
UNION
SELECT talonario, n_comp, t_comp, 'address', cod_client || '/' || cod_direccion_entrega FROM missing_addresses
