SELECT segment, window_end, count(*) AS invoices, count(*) FILTER (days_late > 0) AS late_invoices,
       count(*) FILTER (status = 'Failed') AS failed_invoices,
       late_invoices / count(*) AS late_payment_rate
FROM (SELECT *, invoice_date + unnest(range(180))::INT AS window_end
      FROM (SELECT DISTINCT * FROM invoices))
LEFT JOIN customers USING (customer_id)
WHERE (window_end - DATE '2026-06-30') % 30 = 0
GROUP BY segment, window_end
