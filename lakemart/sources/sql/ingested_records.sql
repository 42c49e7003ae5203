-- Each non-empty archived record with its lineage, and its fields as a map by column name.
SELECT row_id, source_name, map(list(column_name), list(field)) AS fields,
       count(field) AS filled_values,
       received_at AS ingestion_timestamp, CAST(received_at AS DATE) AS ingestion_date, source_file,
       CASE source_name WHEN 'marketing' THEN 'marketing' ELSE 'ecommerce' END AS data_source
FROM {{ record_fields }}
WHERE record_text <> ''
GROUP BY row_id, source_name, received_at, source_file
