-- uses: account_days
SELECT a.customer_id, snapshot_date,
       count(invoice_id) AS p180_invoices,
       count(*) FILTER (days_late > 0) AS p180_late,
       count(*) FILTER (i.status = 'Failed') AS p180_failed,
       coalesce(avg(days_late), 0) AS p180_avg_days_late,
       coalesce(max(days_late), 0) AS p180_max_days_late,
       count(*) FILTER (days_late > 0) / greatest(count(invoice_id), 1) AS late_payment_rate_180d
FROM account_days a
LEFT JOIN (SELECT DISTINCT * FROM invoices) i
       ON i.customer_id = a.customer_id
      AND invoice_date > snapshot_date - 180 AND invoice_date <= snapshot_date
GROUP BY a.customer_id, snapshot_date
