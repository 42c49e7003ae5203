-- The faulty archived records and what is wrong with each.
WITH measured AS (
    SELECT *,
           regexp_replace(header_text, '^\x{feff}', '') AS header,
           '(,("([^"]|"")*"|[^",\r\n]*))*' AS grammar,
           regexp_full_match(',' || header, grammar)
               AND regexp_full_match(',' || record_text, grammar) AS well_formed,
           CAST(len(split(regexp_replace(header, '"[^"]*"', '', 'g'), ',')) AS INTEGER) AS expected,
           CAST(len(split(regexp_replace(record_text, '"[^"]*"', '', 'g'), ',')) AS INTEGER)
               AS found
    FROM csv_records
)
SELECT row_id, source_name, source_file,
       CASE WHEN record_text = '' THEN 'empty'
            WHEN NOT well_formed THEN 'misquoted'
            WHEN found < expected THEN 'short'
            WHEN found > expected THEN 'long' END AS reason,
       CASE WHEN reason IN ('short', 'long') THEN expected END AS expected_fields,
       CASE WHEN reason IN ('short', 'long') THEN found END
               AS found_fields
FROM measured
WHERE reason IS NOT NULL
