-- The notice of each new rejection, per recipient.
SELECT talonario, n_comp, t_comp, unnest(['stock@example.invalid', 'ventas@example.invalid']) AS recipient,
  'Error al sincronizar remito' AS subject,
  'Hay errores en el remito ' || n_comp || '<br>' || string_agg(message || '<br>', '' ORDER BY error_no)
    || '<br><br>Saludos' AS body
FROM (
  SELECT e.*,
    CASE error_code
      WHEN 'article' THEN 'Los artículos ' || detail
      WHEN 'warehouse' THEN 'El deposito ' || detail
      WHEN 'address' THEN 'La dirección con codigo ' || detail || ' del cliente ' || cod_client
      ELSE 'El cliente ' || detail
    END || ' del remito NO existen en la empresa ' || if(error_code = 'customer_not_in_source', 'B', 'A') AS message
  FROM document_errors e JOIN document_verdict v USING (talonario, n_comp, t_comp)
  WHERE v.verdict = 'rejected_new'
)
GROUP BY talonario, n_comp, t_comp
