WITH RECURSIVE paid AS (
    SELECT order_parent_ref AS member, p.* FROM invoice_payments p JOIN order_lines USING (order_line_id)
), holdings AS (
    SELECT DISTINCT member, invoice_reference FROM paid
), links AS (
    SELECT DISTINCT a.member AS source, b.member AS target
    FROM holdings a JOIN holdings b USING (invoice_reference) WHERE a.member <> b.member
), reach AS (
    SELECT source AS order_ref, target AS other FROM links
    UNION
    SELECT order_ref, target FROM reach JOIN links ON source = other
)
SELECT order_ref, min(other) AS group_ref, count(DISTINCT other) AS group_orders, sum(invoice_amount) AS group_invoiced,
       sum(if(invoice_status = 'Pending', invoice_amount, 0)) AS group_pending
FROM reach JOIN paid ON member = other
GROUP BY order_ref
