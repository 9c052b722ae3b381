-- Every ledger export column trimmed of white space at both ends.
SELECT source_file, line_no,
       regexp_replace(journal_entry_no, '^\s+|\s+$', '', 'g') AS journal_entry_no,
       regexp_replace(ledger_posting_date, '^\s+|\s+$', '', 'g') AS ledger_posting_date,
       regexp_replace(account_no, '^\s+|\s+$', '', 'g') AS account_no,
       regexp_replace(legacy_account_no, '^\s+|\s+$', '', 'g') AS legacy_account_no,
       regexp_replace(amount, '^\s+|\s+$', '', 'g') AS amount,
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
