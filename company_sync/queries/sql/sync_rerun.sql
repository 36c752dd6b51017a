-- The counts of a run, and of a second one that finds only the known rejections.
SELECT 1 AS run_no, count(*) AS n_pending, count(*) FILTER (verdict = 'valid') AS n_valid,
  count(*) FILTER (verdict = 'rejected_new') AS n_rejected_new,
  count(*) FILTER (verdict = 'rejected_known') AS n_rejected_known,
  (SELECT sum(rows_inserted) FROM sync_run)::BIGINT AS rows_inserted,
  (SELECT sum(rows_updated) FROM sync_run)::BIGINT AS rows_updated
FROM document_verdict
UNION ALL
SELECT 2, count(*), 0, 0, count(*), 0, 0 FROM document_verdict ANTI JOIN document_key_map USING (n_comp, t_comp)
