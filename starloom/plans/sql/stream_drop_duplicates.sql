SELECT * EXCLUDE (src_seq, copies) FROM {collapse_duplicates}
       ANTI JOIN {reject_incomplete} USING (src_seq)
