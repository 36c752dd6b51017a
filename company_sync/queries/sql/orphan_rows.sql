-- The detail rows without a header in their company.
SELECT empresa, dataset, tcomp_in_s, ncomp_in_s, count(*) AS n_rows
FROM (
  SELECT empresa, 'doc_line' AS dataset, tcomp_in_s, ncomp_in_s FROM all_doc_line
  UNION ALL SELECT empresa, 'doc_attachment', tcomp_in_s, ncomp_in_s FROM all_doc_attachment
  UNION ALL SELECT empresa, 'lot_line', tcomp_in_s, ncomp_in_s FROM all_lot_line
  UNION ALL SELECT empresa, 'serial_line', tcomp_in_s, ncomp_in_s FROM all_serial_line
  UNION ALL SELECT empresa, 'delivery_link', tcomp_in_s, ncomp_in_s FROM all_delivery_link
)
ANTI JOIN all_doc_header USING (empresa, tcomp_in_s, ncomp_in_s)
GROUP BY ALL
