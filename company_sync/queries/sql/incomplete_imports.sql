-- The imported headers and datasets with fewer rows inserted than offered.
WITH offered AS (
  SELECT 'doc_line' AS dataset, tcomp_in_s, ncomp_in_s AS source_ncomp_in_s FROM b_doc_line
  UNION ALL SELECT 'doc_attachment', tcomp_in_s, ncomp_in_s FROM b_doc_attachment
  UNION ALL SELECT 'lot_line', tcomp_in_s, ncomp_in_s FROM b_lot_line
  UNION ALL SELECT 'serial_line', tcomp_in_s, ncomp_in_s FROM (SELECT DISTINCT * FROM b_serial_line)
  UNION ALL SELECT 'delivery_link', tcomp_in_s, ncomp_in_s FROM b_delivery_link
), inserted AS (
  SELECT 'doc_line' AS dataset, tcomp_in_s, ncomp_in_s FROM line_transfer
  UNION ALL SELECT 'doc_attachment', tcomp_in_s, ncomp_in_s FROM attachment_transfer
  UNION ALL SELECT 'lot_line', tcomp_in_s, ncomp_in_s FROM lot_line_transfer
  UNION ALL SELECT 'serial_line', tcomp_in_s, ncomp_in_s FROM serial_line_transfer
  UNION ALL SELECT 'delivery_link', tcomp_in_s, ncomp_in_s FROM delivery_link_transfer
)
SELECT tcomp_in_s, source_ncomp_in_s, ncomp_in_s, dataset, o.n AS n_source, coalesce(i.n, 0) AS n_inserted
FROM document_key_map k
JOIN (SELECT *, count(*) AS n FROM offered GROUP BY ALL) o USING (tcomp_in_s, source_ncomp_in_s)
LEFT JOIN (SELECT *, count(*) AS n FROM inserted GROUP BY ALL) i USING (dataset, tcomp_in_s, ncomp_in_s)
WHERE n_inserted < n_source
