-- The rows of each dataset that a run may change, before it.
SELECT 'doc_header' AS dataset, count(*) AS rows_before FROM a_doc_header
UNION ALL SELECT 'doc_attachment', count(*) FROM a_doc_attachment
UNION ALL SELECT 'doc_line', count(*) FROM a_doc_line
UNION ALL SELECT 'lot', count(*) FROM a_lot
UNION ALL SELECT 'lot_line', count(*) FROM a_lot_line
UNION ALL SELECT 'serial', count(*) FROM a_serial
UNION ALL SELECT 'serial_line', count(*) FROM a_serial_line
UNION ALL SELECT 'order_header', count(*) FROM a_order_header
UNION ALL SELECT 'order_line', count(*) FROM a_order_line
UNION ALL SELECT 'order_text', count(*) FROM a_order_text
UNION ALL SELECT 'delivery_link', count(*) FROM a_delivery_link
UNION ALL SELECT 'order_doc_link', count(*) FROM a_order_doc_link
UNION ALL SELECT 'stock', count(*) FROM a_stock
UNION ALL SELECT 'lot_stock', count(*) FROM a_lot_stock
UNION ALL SELECT 'error_ledger', count(*) FROM a_error_ledger
