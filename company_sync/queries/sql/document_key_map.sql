-- The new internal number and id of each imported header.
SELECT h.tcomp_in_s, h.ncomp_in_s AS source_ncomp_in_s, h.talonario, h.n_comp, h.t_comp,
  lpad((coalesce(a.highest, 0) + row_number() OVER (PARTITION BY h.tcomp_in_s ORDER BY h.ncomp_in_s))::VARCHAR, 8, '0')
    AS ncomp_in_s,
  (SELECT coalesce(max(id_sta14), 0) FROM a_doc_header) + row_number() OVER (ORDER BY h.tcomp_in_s, h.ncomp_in_s)
    AS id_sta14
FROM pending_headers h
ANTI JOIN document_errors e USING (talonario, n_comp, t_comp)
LEFT JOIN (
  SELECT tcomp_in_s, max(TRY_CAST(ncomp_in_s AS BIGINT)) AS highest
  FROM a_doc_header
  WHERE regexp_full_match(ncomp_in_s, '[0-9]{1,8}')
  GROUP BY ALL
) a ON a.tcomp_in_s = h.tcomp_in_s
