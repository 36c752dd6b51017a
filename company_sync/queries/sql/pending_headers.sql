-- All headers that share the document key of a pending note.
SELECT h.* FROM b_doc_header h SEMI JOIN pending_documents p USING (talonario, n_comp, t_comp)
