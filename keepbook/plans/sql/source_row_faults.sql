-- Every source row as text, with its key and the rules that it breaks.
WITH known AS (SELECT customer_id FROM customers)
SELECT 'price_plans' AS table_name, t::TEXT AS content, plan_id::TEXT AS key,
       (plan_id || plan_name || tier || base_price_per_seat || features_available) IS NULL
           AS lacks_value,
       []::TEXT[] AS faulty_columns
FROM price_plans t
UNION ALL
SELECT 'customers', t::TEXT, customer_id::TEXT,
       (customer_id || company_name || signup_date || segment) IS NULL, []
FROM customers t
UNION ALL
SELECT 'subscriptions', t::TEXT, subscription_id::TEXT,
       (status || subscription_id || customer_id || plan_id || start_date || mrr || discount_pct
        || billing_cycle || seats_licensed) IS NULL,
       [if(customer_id NOT IN (FROM known), 'customer_id', NULL),
        if(plan_id NOT IN (SELECT plan_id FROM price_plans), 'plan_id', NULL),
        if(status NOT IN ('Active', 'Churned'), 'status', NULL),
        if(billing_cycle NOT IN ('Monthly', 'Annual'), 'billing_cycle', NULL)]
FROM subscriptions t
UNION ALL
SELECT 'usage_monthly', t::TEXT, customer_id || ' ' || month_start,
       ('' || customer_id || month_start || logins || active_days || seats_active || features_used
        || features_available || api_calls || loaded_on) IS NULL,
       [if(customer_id NOT IN (FROM known), 'customer_id', NULL)]
FROM usage_monthly t
UNION ALL
SELECT 'support_tickets', t::TEXT, ticket_id::TEXT,
       ('' || ticket_id || customer_id || created_at || is_escalated || loaded_on) IS NULL,
       [if(customer_id NOT IN (FROM known), 'customer_id', NULL),
        if(severity NOT IN ('Low', 'Medium', 'High', 'Critical'), 'severity', NULL),
        if(csat_score NOT BETWEEN 1 AND 5, 'csat_score', NULL)]
FROM support_tickets t
UNION ALL
SELECT 'invoices', t::TEXT, invoice_id::TEXT,
       (status || invoice_id || customer_id || invoice_date || amount || days_late || loaded_on)
           IS NULL,
       [if(customer_id NOT IN (FROM known), 'customer_id', NULL),
        if(status NOT IN ('Paid', 'Paid Late', 'Failed'), 'status', NULL)]
FROM invoices t
UNION ALL
SELECT 'churn_events', t::TEXT, customer_id::TEXT, customer_id IS NULL OR churn_date IS NULL,
       [if(customer_id NOT IN (FROM known), 'customer_id', NULL)]
FROM churn_events t
