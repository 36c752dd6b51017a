-- One notice per document number and day; within one micro-batch the earliest rejection causes it.
SELECT n_comp, t_comp, fecha::DATE AS notice_date, min(fecha) AS notified_at
FROM a_error_ledger
WHERE n_comp IS NOT NULL AND t_comp IS NOT NULL AND fecha IS NOT NULL
GROUP BY ALL
