-- Ledger lines trimmed and typed (repeats kept).
SELECT source_file, line_no, regexp_replace(journal_entry_no, '^\s+|\s+$', '', 'g') AS journal_entry_no, try_strptime(regexp_replace(ledger_posting_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')::DATE AS ledger_posting_date,
       regexp_replace(account_no, '^\s+|\s+$', '', 'g') AS account_no, regexp_replace(legacy_account_no, '^\s+|\s+$', '', 'g') AS legacy_account_no,
       CASE WHEN amount IS NULL THEN 0::DECIMAL(12,2) ELSE TRY_CAST(regexp_replace(translate(amount, '($,)', '-'), '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) END AS amount, regexp_replace(trx_description, '^\s+|\s+$', '', 'g') AS trx_description,
       regexp_replace(vendor_or_customer_name, '^\s+|\s+$', '', 'g') AS vendor_or_customer_name, regexp_replace(document_no, '^\s+|\s+$', '', 'g') AS document_no,
       regexp_replace(account_description, '^\s+|\s+$', '', 'g') AS account_description, regexp_replace(account_type, '^\s+|\s+$', '', 'g') AS account_type
FROM ledger_lines
