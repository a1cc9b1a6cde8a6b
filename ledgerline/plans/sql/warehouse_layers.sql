-- Silver and gold layers computed from the raw extracts, as common table
-- expressions for DuckDB.  Each report's reference query selects from them.
WITH
s_gl_accounts AS (
    SELECT trim(account_id) AS account_id, trim(account_name) AS account_name,
           upper(trim(cost_center)) AS cost_center, trim(department) AS department
    FROM (SELECT DISTINCT account_id, account_name, cost_center, department FROM gl_accounts)
),
v_raw AS (
    SELECT DISTINCT vendor_id, vendor_name, category, region, payment_terms, currency,
           creation_date, last_update_date, snapshot_no
    FROM vendor_snapshots
),
v_parsed AS (
    SELECT *,
        trim(vendor_name) AS t_name,
        CASE upper(trim(category))
            WHEN 'RAW MATERIALS' THEN 'Raw Materials' WHEN 'IT SERVICES' THEN 'IT Services'
            WHEN 'LOGISTICS' THEN 'Logistics' WHEN 'OFFICE SUPPLIES' THEN 'Office Supplies'
            WHEN 'CONSULTING' THEN 'Consulting' ELSE 'Unknown' END AS c_category,
        CASE upper(trim(region))
            WHEN 'NORTH AMERICA' THEN 'North America' WHEN 'EMEA' THEN 'EMEA'
            WHEN 'APAC' THEN 'APAC' WHEN 'LATAM' THEN 'LATAM' ELSE 'Unknown' END AS c_region,
        coalesce(nullif(upper(trim(payment_terms)), ''), 'Unknown') AS c_terms,
        coalesce(try_strptime(trim(creation_date), '%Y-%m-%d')::DATE,
                 try_strptime(trim(creation_date), '%m/%d/%Y')::DATE,
                 try_strptime(trim(creation_date), '%d-%b-%Y')::DATE) AS c_created,
        coalesce(try_strptime(trim(last_update_date), '%Y-%m-%d')::DATE,
                 try_strptime(trim(last_update_date), '%m/%d/%Y')::DATE,
                 try_strptime(trim(last_update_date), '%d-%b-%Y')::DATE) AS c_updated
    FROM v_raw
),
s_vendors AS (
    SELECT CAST(snapshot_no AS INTEGER) AS snapshot_no, trim(vendor_id) AS vendor_id,
        CASE WHEN t_name = upper(t_name) OR t_name = lower(t_name) THEN
            array_to_string(list_transform(range(1, length(t_name) + 1),
                lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(t_name), i - 1, 1), '[\p{L}\p{N}]')
                          THEN upper(substr(lower(t_name), i, 1))
                          ELSE substr(lower(t_name), i, 1) END), '')
        ELSE t_name END AS vendor_name,
        c_category AS category, c_region AS region, c_terms AS payment_terms,
        CAST(CASE c_terms WHEN 'NET15' THEN 15 WHEN 'NET30' THEN 30 WHEN 'NET45' THEN 45
             WHEN 'NET60' THEN 60 WHEN '2/10 NET30' THEN 30 END AS INTEGER) AS payment_terms_days,
        upper(trim(currency)) AS currency, c_created AS creation_date, c_updated AS last_update_date,
        nullif(concat_ws(',',
            CASE WHEN payment_terms IS NULL THEN 'MISSING_PAYMENT_TERMS' END,
            CASE WHEN region IS NULL THEN 'MISSING_REGION' END,
            CASE WHEN category IS NOT NULL AND c_category = 'Unknown' THEN 'UNMAPPED_CATEGORY' END,
            CASE WHEN c_created IS NULL THEN 'UNPARSEABLE_CREATION_DATE' END,
            CASE WHEN c_updated IS NULL THEN 'UNPARSEABLE_LAST_UPDATE_DATE' END), '') AS data_quality_flags
    FROM v_parsed
),
s_vendors_f AS (
    SELECT *, data_quality_flags IS NOT NULL AS is_dq_flagged FROM s_vendors
),
po_parsed AS (
    SELECT p.*, r.rate_to_usd, upper(trim(p.currency)) AS c_currency,
        coalesce(try_strptime(trim(po_date), '%Y-%m-%d')::DATE,
                 try_strptime(trim(po_date), '%m/%d/%Y')::DATE,
                 try_strptime(trim(po_date), '%d-%b-%Y')::DATE) AS c_po_date,
        coalesce(try_strptime(trim(goods_receipt_date), '%Y-%m-%d')::DATE,
                 try_strptime(trim(goods_receipt_date), '%m/%d/%Y')::DATE,
                 try_strptime(trim(goods_receipt_date), '%d-%b-%Y')::DATE) AS c_gr_date,
        try_cast(trim(po_amount) AS DECIMAL(15,2)) AS c_amount,
        CASE upper(trim(po_status)) WHEN 'OPEN' THEN 'Open' WHEN 'CLOSED' THEN 'Closed'
            WHEN 'CANCELLED' THEN 'Cancelled' WHEN 'PARTIALLY RECEIVED' THEN 'Partially Received'
            ELSE 'Unknown' END AS c_status
    FROM (SELECT DISTINCT * FROM purchase_orders) p
    JOIN fx_rates r ON upper(trim(p.currency)) = r.currency_code
),
s_purchase_orders AS (
    SELECT trim(po_id) AS po_id, trim(vendor_id) AS vendor_id, c_po_date AS po_date,
        c_amount AS po_amount, c_currency AS currency,
        CAST(round(c_amount * rate_to_usd, 2) AS DECIMAL(15,2)) AS po_amount_usd,
        c_gr_date AS goods_receipt_date, c_status AS po_status,
        nullif(concat_ws(',',
            CASE WHEN goods_receipt_date IS NULL OR goods_receipt_date = '' THEN 'NO_GOODS_RECEIPT' END,
            CASE WHEN c_gr_date < c_po_date THEN 'GR_BEFORE_PO_DATE' END,
            CASE WHEN c_status = 'Unknown' THEN 'UNMAPPED_PO_STATUS' END,
            CASE WHEN c_amount <= 0 THEN 'NON_POSITIVE_AMOUNT' END), '') AS data_quality_flags
    FROM po_parsed
),
inv_parsed AS (
    SELECT i.*, r.rate_to_usd, upper(trim(i.currency)) AS c_currency,
        nullif(trim(po_id), '') AS c_po_id,
        coalesce(try_strptime(trim(invoice_date), '%Y-%m-%d')::DATE,
                 try_strptime(trim(invoice_date), '%m/%d/%Y')::DATE,
                 try_strptime(trim(invoice_date), '%d-%b-%Y')::DATE) AS c_inv_date,
        coalesce(try_strptime(trim(due_date), '%Y-%m-%d')::DATE,
                 try_strptime(trim(due_date), '%m/%d/%Y')::DATE,
                 try_strptime(trim(due_date), '%d-%b-%Y')::DATE) AS c_due_date,
        try_cast(trim(amount) AS DECIMAL(15,2)) AS c_amount,
        CASE upper(trim(status)) WHEN 'PAID' THEN 'Paid' WHEN 'UNPAID' THEN 'Unpaid'
            ELSE 'Unknown' END AS c_status
    FROM (SELECT DISTINCT * FROM invoices) i
    JOIN fx_rates r ON upper(trim(i.currency)) = r.currency_code
),
s_invoices AS (
    SELECT trim(invoice_id) AS invoice_id, trim(vendor_id) AS vendor_id, c_po_id AS po_id,
        trim(gl_account_id) AS gl_account_id, c_inv_date AS invoice_date, c_due_date AS due_date,
        c_amount AS amount, c_currency AS currency,
        CAST(round(c_amount * rate_to_usd, 2) AS DECIMAL(15,2)) AS amount_usd, c_status AS status,
        nullif(concat_ws(',',
            CASE WHEN c_po_id IS NULL THEN 'NON_PO_SPEND' END,
            CASE WHEN c_due_date < c_inv_date THEN 'DUE_BEFORE_INVOICE' END,
            CASE WHEN c_status = 'Unknown' THEN 'UNMAPPED_STATUS' END,
            CASE WHEN c_amount <= 0 THEN 'NON_POSITIVE_AMOUNT' END), '') AS data_quality_flags
    FROM inv_parsed
),
pay_parsed AS (
    SELECT p.*, r.rate_to_usd, upper(trim(p.currency)) AS c_currency,
        coalesce(try_strptime(trim(payment_date), '%Y-%m-%d')::DATE,
                 try_strptime(trim(payment_date), '%m/%d/%Y')::DATE,
                 try_strptime(trim(payment_date), '%d-%b-%Y')::DATE) AS c_pay_date,
        try_cast(trim(amount_paid) AS DECIMAL(15,2)) AS c_amount,
        CASE upper(trim(payment_method)) WHEN 'ACH' THEN 'ACH' WHEN 'WIRE TRANSFER' THEN 'Wire Transfer'
            WHEN 'CHECK' THEN 'Check' WHEN 'CORPORATE CARD' THEN 'Corporate Card'
            ELSE 'Unknown' END AS c_method
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN fx_rates r ON upper(trim(p.currency)) = r.currency_code
),
s_payments AS (
    SELECT trim(payment_id) AS payment_id, trim(invoice_id) AS invoice_id, c_pay_date AS payment_date,
        c_amount AS amount_paid, c_currency AS currency,
        CAST(round(c_amount * rate_to_usd, 2) AS DECIMAL(15,2)) AS amount_paid_usd,
        c_method AS payment_method,
        nullif(concat_ws(',',
            CASE WHEN c_method = 'Unknown' THEN 'UNMAPPED_PAYMENT_METHOD' END,
            CASE WHEN c_amount <= 0 THEN 'NON_POSITIVE_AMOUNT' END), '') AS data_quality_flags
    FROM pay_parsed
),
-- Type 2 vendor history: after a vendor's appearance in any snapshot its
-- current version carries that snapshot's category and terms, so a version
-- starts at the first appearance and wherever either differs from the
-- vendor's previous appearance.
v_steps AS (
    SELECT *,
        lag(snapshot_no) OVER w AS prev_snapshot,
        lag(category) OVER w AS prev_category,
        lag(payment_terms) OVER w AS prev_terms
    FROM s_vendors WINDOW w AS (PARTITION BY vendor_id ORDER BY snapshot_no)
),
v_versions AS (
    SELECT *, CASE WHEN prev_snapshot IS NULL THEN creation_date ELSE last_update_date END AS start_date
    FROM v_steps
    WHERE prev_snapshot IS NULL OR prev_category IS DISTINCT FROM category
       OR prev_terms IS DISTINCT FROM payment_terms
),
v_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY snapshot_no) AS version_number,
        lead(start_date) OVER (PARTITION BY vendor_id ORDER BY snapshot_no) AS next_start,
        row_number() OVER (PARTITION BY snapshot_no ORDER BY vendor_id) AS pos_in_snapshot,
        count(*) OVER (PARTITION BY snapshot_no) AS created_in_snapshot
    FROM v_versions
),
v_offsets AS (
    SELECT snapshot_no,
        coalesce(sum(n) OVER (ORDER BY snapshot_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM (SELECT snapshot_no, count(*) AS n FROM v_versions GROUP BY snapshot_no)
),
dim_vendor AS (
    SELECT CAST(o.before + v.pos_in_snapshot AS BIGINT) AS vendor_key, v.vendor_id, v.vendor_name,
        v.category, v.region, v.payment_terms, v.payment_terms_days, v.currency,
        v.start_date AS effective_start_date,
        coalesce(CAST(v.next_start - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_end_date,
        v.next_start IS NULL AS is_current, CAST(v.version_number AS INTEGER) AS version_number,
        v.creation_date AS source_creation_date, v.last_update_date AS source_last_update,
        v.data_quality_flags
    FROM v_numbered v JOIN v_offsets o USING (snapshot_no)
),
dim_gl_account AS (
    SELECT CAST(row_number() OVER (ORDER BY account_id) AS BIGINT) AS account_key,
        account_id, account_name, cost_center, department
    FROM (SELECT DISTINCT ON (account_id) * FROM s_gl_accounts ORDER BY account_id, account_name)
),
fact_purchase_order AS (
    SELECT p.po_id, d.vendor_key, p.vendor_id,
        CAST(strftime(p.po_date, '%Y%m%d') AS INTEGER) AS po_date_key, p.po_date,
        CAST(strftime(p.goods_receipt_date, '%Y%m%d') AS INTEGER) AS goods_receipt_date_key,
        p.goods_receipt_date, p.po_amount, p.currency, p.po_amount_usd, p.po_status,
        p.goods_receipt_date IS NOT NULL AS is_goods_received
    FROM s_purchase_orders p JOIN dim_vendor d
      ON p.vendor_id = d.vendor_id AND p.po_date BETWEEN d.effective_start_date AND d.effective_end_date
),
fact_invoice AS (
    SELECT i.invoice_id, d.vendor_key, i.vendor_id, a.account_key, i.gl_account_id, i.po_id,
        CAST(strftime(i.invoice_date, '%Y%m%d') AS INTEGER) AS invoice_date_key, i.invoice_date,
        CAST(strftime(i.due_date, '%Y%m%d') AS INTEGER) AS due_date_key, i.due_date,
        i.amount, i.currency, i.amount_usd, i.status, i.po_id IS NULL AS is_non_po_spend,
        CAST(i.due_date - i.invoice_date AS INTEGER) AS term_days
    FROM s_invoices i
    JOIN dim_vendor d
      ON i.vendor_id = d.vendor_id AND i.invoice_date BETWEEN d.effective_start_date AND d.effective_end_date
    LEFT JOIN dim_gl_account a ON i.gl_account_id = a.account_id
),
fact_payment AS (
    SELECT p.payment_id, p.invoice_id, f.vendor_key, f.vendor_id,
        CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS payment_date_key, p.payment_date,
        p.amount_paid, p.currency, p.amount_paid_usd, p.payment_method,
        CAST(p.payment_date - f.invoice_date AS INTEGER) AS days_to_pay,
        CAST(greatest(p.payment_date - f.due_date, 0) AS INTEGER) AS days_late,
        p.payment_date > f.due_date AS is_late
    FROM s_payments p JOIN fact_invoice f ON p.invoice_id = f.invoice_id
),
current_vendor AS (
    SELECT * FROM dim_vendor WHERE is_current
),
dup_pairs AS (
    SELECT a.invoice_id AS invoice_1, b.invoice_id AS invoice_2, a.vendor_id, a.vendor_key,
        a.amount, a.currency, a.amount_usd, a.invoice_date AS invoice_1_date,
        b.invoice_date AS invoice_2_date, a.invoice_date_key,
        CAST(abs(b.invoice_date - a.invoice_date) AS INTEGER) AS days_apart,
        a.po_id AS invoice_1_po, b.po_id AS invoice_2_po,
        a.status AS invoice_1_status, b.status AS invoice_2_status
    FROM fact_invoice a JOIN fact_invoice b
      ON a.vendor_id = b.vendor_id AND a.amount = b.amount AND a.invoice_id < b.invoice_id
     AND abs(b.invoice_date - a.invoice_date) <= 3
),
po_billing AS (
    SELECT po_id, count(*) AS invoice_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_invoiced,
        CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_invoiced_usd,
        string_agg(invoice_id, ', ' ORDER BY invoice_id) AS invoice_ids
    FROM fact_invoice WHERE po_id IS NOT NULL GROUP BY po_id
),
po_match AS (
    SELECT p.*, b.invoice_count, b.total_invoiced, b.total_invoiced_usd, b.invoice_ids,
        CAST(b.total_invoiced - p.po_amount AS DECIMAL(26,2)) AS variance_amount,
        CASE WHEN p.po_amount <> 0 THEN
            CAST(round(CAST(b.total_invoiced - p.po_amount AS DECIMAL(38,4)) * 100 / p.po_amount, 2) AS DECIMAL(12,2))
        END AS pct_variance,
        p.po_amount > 0 AND abs(b.total_invoiced - p.po_amount) * 20 > p.po_amount AS is_exception,
        (p.po_amount > 0 AND (b.total_invoiced - p.po_amount) * 20 > p.po_amount)
            OR (p.po_amount < 0 AND (b.total_invoiced - p.po_amount) * 20 < p.po_amount) AS over_exact,
        (p.po_amount > 0 AND (b.total_invoiced - p.po_amount) * 20 < -p.po_amount)
            OR (p.po_amount < 0 AND (b.total_invoiced - p.po_amount) * 20 > -p.po_amount) AS under_exact
    FROM fact_purchase_order p JOIN po_billing b USING (po_id)
)
