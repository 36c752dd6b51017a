-- The destination's customer for each pending document.
SELECT h.talonario, h.n_comp, h.t_comp, min(a.cod_client) AS cod_client, count(DISTINCT a.cod_client) AS n_matches
FROM pending_headers h
JOIN b_customer b ON b.cod_client = h.cod_pro_cl
JOIN a_customer a ON a.razon_soci = b.razon_soci
WHERE a.cod_client IS NOT NULL
GROUP BY ALL
