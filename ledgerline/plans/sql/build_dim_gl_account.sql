SELECT account_key, account_id, account_name, cost_center, department FROM dim_gl_account
