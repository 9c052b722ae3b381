-- Ledger lines per programme whose account list holds their account.
WITH accounts(program, account) AS (
    VALUES ('OH', '10010000002030794100403752'), ('RL', 'A00119120300000'), ('RL', 'A00119220300000'),
           ('RL', '100169700600351'), ('RL', '100169700600325'), ('SC', 'A00119320300000'),
           ('SC', '100169700600351'), ('SC', '100169701300325')
),
matched AS (
    SELECT a.program, l.source_file, l.line_no,
           any_value(l.journal_entry_no) AS journal_entry_no, any_value(l.account_no) AS account_no
    FROM ledger_lines l JOIN accounts a ON regexp_replace(replace(l.legacy_account_no, '-', ''), '^\s+|\s+$', '', 'g') = a.account
    GROUP BY a.program, l.source_file, l.line_no
)
SELECT program, source_file, line_no, journal_entry_no, account_no FROM matched
