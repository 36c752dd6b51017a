-- The inserted images, by size and digest.
SELECT x.talonario, x.tcomp_in_s, k.ncomp_in_s, x.filler,
  octet_length(x.img_typ) AS img_bytes, sha256(x.img_typ) AS img_sha256
FROM b_doc_attachment x
JOIN document_key_map k ON k.tcomp_in_s = x.tcomp_in_s AND k.source_ncomp_in_s = x.ncomp_in_s
ANTI JOIN a_doc_attachment a ON a.tcomp_in_s = k.tcomp_in_s AND a.ncomp_in_s = k.ncomp_in_s
