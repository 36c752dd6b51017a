-- The rows that a run inserts or updates, per dataset.
SELECT 'doc_header' AS dataset, 'insert' AS action, count(*) AS n_rows FROM header_transfer
UNION ALL SELECT 'doc_attachment', 'insert', count(*) FROM attachment_transfer
UNION ALL SELECT 'doc_line', 'insert', count(*) FROM line_transfer
UNION ALL SELECT 'lot', 'insert', count(*) FROM lot_transfer
UNION ALL SELECT 'lot_line', 'insert', count(*) FROM lot_line_transfer
UNION ALL SELECT 'serial', 'insert', count(*) FROM serial_transfer
UNION ALL SELECT 'serial_line', 'insert', count(*) FROM serial_line_transfer
UNION ALL SELECT 'order_header', 'insert', count(*) FROM order_transfer
UNION ALL SELECT 'order_line', 'insert', count(*) FROM order_line_transfer
UNION ALL SELECT 'order_text', 'insert', count(*) FROM order_text_transfer
UNION ALL SELECT 'delivery_link', 'insert', count(*) FROM delivery_link_transfer
UNION ALL SELECT 'order_doc_link', 'insert', count(*) FROM order_doc_link_transfer
UNION ALL SELECT 'stock', 'update', count(*) FROM stock_update WHERE updated
UNION ALL SELECT 'lot_stock', 'update', count(*) FROM lot_stock_update WHERE updated
UNION ALL SELECT 'error_ledger', 'insert', count(*) FROM document_verdict WHERE verdict = 'rejected_new'
