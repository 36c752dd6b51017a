-- The customer names of each pending document that lead to no code in the destination.
SELECT DISTINCT h.talonario, h.n_comp, h.t_comp, b.razon_soci
FROM pending_headers h
JOIN b_customer b ON b.cod_client = h.cod_pro_cl
LEFT JOIN a_customer a ON a.razon_soci = b.razon_soci
WHERE a.cod_client IS NULL
