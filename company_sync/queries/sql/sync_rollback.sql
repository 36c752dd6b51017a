-- What a failed run had planned, beside the untouched destination.
SELECT dataset, rows_inserted + rows_updated AS rows_planned, rows_before AS rows_visible,
  CASE dataset
    WHEN 'stock' THEN (SELECT sum(cant_stock) FROM a_stock)
    WHEN 'lot_stock' THEN (SELECT sum(cantidad) FROM a_lot_stock)
  END AS stock_total
FROM sync_run
