SELECT customer_id, company_name, signup_date,
       date_trunc('month', signup_date)::DATE AS signup_month, segment, industry,
       acquisition_channel, city, state, billing_cycle, seats_licensed, status
FROM customers
LEFT JOIN subscriptions USING (customer_id)
