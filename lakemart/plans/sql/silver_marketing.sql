-- Marketing history and the waiting marketing files, aligned by column name.
SELECT campaign_id, campaign_date, channel, target_state, impressions, click_count, spend, notes,
       CAST(NULL AS VARCHAR) AS export_note,
       ingestion_timestamp, ingestion_date, source_file, data_source
FROM bronze_marketing
UNION ALL
SELECT fields['campaign_id'], fields['campaign_date'], fields['channel'], fields['target_state'],
       fields['impressions'], fields['click_count'], fields['spend'], fields['notes'],
       fields['export_note'], ingestion_timestamp, ingestion_date, source_file, data_source
FROM {{ ingested_records }}
WHERE source_name = 'marketing'
