-- Each imported document number with the id and customer of its first header.
SELECT k.n_comp, k.t_comp, min(k.id_sta14) AS id_sta14, arg_min(r.cod_client, k.id_sta14) AS cod_client
FROM document_key_map k JOIN resolved_customers r USING (talonario, n_comp, t_comp)
GROUP BY ALL
