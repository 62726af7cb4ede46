-- uses: source_row_faults, source_tables
SELECT table_name, rule, column_name,
       CASE rule WHEN 'duplicate_key' THEN count(content) - count(DISTINCT key)
                 WHEN 'missing_value' THEN count(*) FILTER (lacks_value)
                 ELSE count(*) FILTER (list_contains(faulty_columns, column_name)) END AS violations
FROM (SELECT table_name, unnest(['duplicate_key', 'missing_value']) AS rule,
             unnest([key_columns, '*']) AS column_name
      FROM source_tables
      UNION ALL
      SELECT table_name, 'unknown_reference', 'customer_id'
      FROM source_tables WHERE table_name NOT IN ('price_plans', 'customers')
      UNION ALL
      VALUES ('subscriptions', 'unknown_reference', 'plan_id'),
             ('subscriptions', 'not_allowed', 'status'),
             ('subscriptions', 'not_allowed', 'billing_cycle'),
             ('support_tickets', 'not_allowed', 'severity'),
             ('support_tickets', 'not_allowed', 'csat_score'),
             ('invoices', 'not_allowed', 'status'))
LEFT JOIN source_row_faults USING (table_name)
GROUP BY table_name, rule, column_name
