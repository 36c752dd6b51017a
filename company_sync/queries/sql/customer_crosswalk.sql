-- Each source customer's counterpart in the destination.
SELECT b.cod_client AS b_cod_client, min(a.cod_client) AS a_cod_client, count(DISTINCT a.cod_client) AS n_matches,
  CASE WHEN bool_or(a.cod_client IS NULL) THEN 'missing' WHEN n_matches > 1 THEN 'ambiguous' ELSE 'matched' END
    AS status
FROM b_customer b LEFT JOIN a_customer a USING (razon_soci)
WHERE b.cod_client IS NOT NULL
GROUP BY b.cod_client
