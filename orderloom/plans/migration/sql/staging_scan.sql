SELECT src_seq, nullif(COLUMNS(* EXCLUDE (src_seq, sent_at)), ''), sent_at FROM order_staging
