-- Every ledger amount in accounting notation as decimal(12,2).
SELECT source_file, line_no, amount AS raw, CASE WHEN amount IS NULL THEN 0::DECIMAL(12,2) ELSE TRY_CAST(regexp_replace(translate(amount, '($,)', '-'), '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) END AS amount FROM ledger_lines
