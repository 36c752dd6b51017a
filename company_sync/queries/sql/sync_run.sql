-- Each dataset's rows before and after a run.
SELECT dataset, rows_before, if(action = 'insert', n_rows, 0) AS rows_inserted,
  if(action = 'update', n_rows, 0) AS rows_updated, rows_before + rows_inserted AS rows_after
FROM destination_row_counts JOIN sync_summary USING (dataset)
