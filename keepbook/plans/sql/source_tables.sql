SELECT * FROM (VALUES
    ('price_plans', 'plan_id'), ('customers', 'customer_id'), ('subscriptions', 'subscription_id'),
    ('usage_monthly', 'customer_id,month_start'), ('support_tickets', 'ticket_id'),
    ('invoices', 'invoice_id'), ('churn_events', 'customer_id')
) AS sources(table_name, key_columns)
