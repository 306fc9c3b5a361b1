-- uses: feed
SELECT l.src_seq, l.order_parent_ref, min(h.src_seq) AS header_seq, count(h.src_seq) AS header_count
FROM (FROM feed WHERE row_kind = 'line' AND sent_at IS NOT NULL) l
LEFT JOIN (FROM feed WHERE row_kind = 'header') h
    ON h.order_ref = l.order_parent_ref
    AND h.sent_at BETWEEN l.sent_at - INTERVAL 24 HOURS AND l.sent_at + INTERVAL 24 HOURS
GROUP BY ALL
