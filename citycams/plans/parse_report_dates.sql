-- Each review line's violation date parsed by the feeds' formats.
SELECT source_file, line_no, vio_date,
       coalesce(try_strptime(regexp_replace(regexp_replace(vio_date, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g'), '%b %d %Y %I:%M%p'), try_strptime(regexp_replace(regexp_replace(vio_date, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g'), '%b %d, %Y'),
                try_strptime(regexp_replace(regexp_replace(vio_date, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g'), '%m/%d/%Y'), try_strptime(regexp_replace(regexp_replace(vio_date, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g'), '%b %d, %Y %H:%M:%S')) AS vio_ts
FROM review_lines
