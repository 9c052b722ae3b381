-- Net amount and entries per programme, account and posting month.
WITH accounts(program, account) AS (
    VALUES ('OH', '10010000002030794100403752'), ('RL', 'A00119120300000'), ('RL', 'A00119220300000'),
           ('RL', '100169700600351'), ('RL', '100169700600325'), ('SC', 'A00119320300000'),
           ('SC', '100169700600351'), ('SC', '100169701300325')
),
typed AS (
    SELECT source_file, line_no, landed_at,
           regexp_replace(journal_entry_no, '^\s+|\s+$', '', 'g') AS journal_entry_no,
           try_strptime(regexp_replace(ledger_posting_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')::DATE AS ledger_posting_date,
           regexp_replace(account_no, '^\s+|\s+$', '', 'g') AS account_no,
           regexp_replace(legacy_account_no, '^\s+|\s+$', '', 'g') AS legacy_account_no,
           CASE WHEN amount IS NULL THEN 0::DECIMAL(12,2) ELSE TRY_CAST(regexp_replace(translate(amount, '($,)', '-'), '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) END AS amount,
           regexp_replace(source_journal, '^\s+|\s+$', '', 'g') AS source_journal,
           regexp_replace(trx_reference, '^\s+|\s+$', '', 'g') AS trx_reference,
           regexp_replace(trx_description, '^\s+|\s+$', '', 'g') AS trx_description,
           regexp_replace(user_who_posted, '^\s+|\s+$', '', 'g') AS user_who_posted,
           regexp_replace(trx_no, '^\s+|\s+$', '', 'g') AS trx_no,
           regexp_replace(vendor_id_or_customer_id, '^\s+|\s+$', '', 'g') AS vendor_id_or_customer_id,
           regexp_replace(vendor_or_customer_name, '^\s+|\s+$', '', 'g') AS vendor_or_customer_name,
           regexp_replace(document_no, '^\s+|\s+$', '', 'g') AS document_no,
           regexp_replace(trx_source, '^\s+|\s+$', '', 'g') AS trx_source,
           regexp_replace(account_description, '^\s+|\s+$', '', 'g') AS account_description,
           regexp_replace(account_type, '^\s+|\s+$', '', 'g') AS account_type,
           regexp_replace(agency_or_category, '^\s+|\s+$', '', 'g') AS agency_or_category
    FROM ledger_lines
    WHERE regexp_replace(replace(legacy_account_no, '-', ''), '^\s+|\s+$', '', 'g') IN (SELECT account FROM accounts)
),
financial AS (
    SELECT journal_entry_no, account_no, ledger_posting_date, legacy_account_no, amount, source_journal, trx_reference, trx_description, user_who_posted, trx_no, vendor_id_or_customer_id, vendor_or_customer_name, document_no, trx_source, account_description, account_type, agency_or_category
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY journal_entry_no, account_no
                               ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT a.program, f.account_no, date_trunc('month', f.ledger_posting_date)::DATE AS month,
       sum(f.amount)::DECIMAL(14,2) AS amount, count(*) AS entries
FROM financial f JOIN accounts a ON regexp_replace(replace(f.legacy_account_no, '-', ''), '^\s+|\s+$', '', 'g') = a.account
GROUP BY ALL
