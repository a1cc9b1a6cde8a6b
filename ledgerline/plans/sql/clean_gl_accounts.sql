SELECT account_id, account_name, cost_center, department FROM s_gl_accounts
