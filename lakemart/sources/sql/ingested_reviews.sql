-- The archived reviews records as Bronze rows.
SELECT row_id,
       fields['review_id'] AS review_id,
       fields['order_id'] AS order_id,
       fields['review_score'] AS review_score,
       fields['review_comment_title'] AS review_comment_title,
       fields['review_comment_message'] AS review_comment_message,
       fields['review_creation_date'] AS review_creation_date,
       fields['review_answer_timestamp'] AS review_answer_timestamp,
       ingestion_timestamp, ingestion_date, source_file, data_source
FROM {{ ingested_records }}
WHERE source_name = 'reviews'
