SELECT p.month, p.payment_method, count(*) AS created_count,
    count(*) FILTER (charged) AS authorized_count,
    count(t.receipt_id) AS receipt_count,
    count(*) FILTER (t.payout_status_group = 'COMPLETED') AS completed_count,
    authorized_count / created_count AS authorized_share,
    receipt_count / created_count AS receipt_share,
    completed_count / created_count AS completed_share
FROM (SELECT *, status IN ('SUCCESSFUL', 'REFUNDED') AS charged FROM described_payments) p
LEFT JOIN trf_transfers t ON t.payment_id = p.payment_id AND charged
GROUP BY p.month, p.payment_method
