-- uses: row_fates
SELECT supplier_name, count(*) FILTER ('rejected' IN (supplier_outcome, row_outcome)) AS rejected_rows,
       count(*) FILTER (row_outcome = 'rejected' AND src_seq IN (SELECT src_seq FROM valid_lines)) AS awaiting_order,
       coalesce(sum(line_amount) FILTER (row_outcome = 'rejected' AND row_kind = 'line'), 0) AS held_amount,
       count(*) AS sent_rows, rejected_rows / sent_rows AS rejected_share
FROM feed JOIN row_fates USING (src_seq, row_kind)
GROUP BY supplier_name
HAVING rejected_rows > 0
