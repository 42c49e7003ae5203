-- Rows per source and load day, against the median of the six load days before.
SELECT source_name, ingestion_date, count(*) AS row_count,
       median(count(*)) OVER (
           PARTITION BY source_name ORDER BY ingestion_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
       ) AS usual_rows,
       CASE WHEN row_count > usual_rows * 1.5 THEN 'spike'
            WHEN row_count * 1.5 < usual_rows THEN 'drop' END AS anomaly
FROM {{ bronze_lineage }}
GROUP BY source_name, ingestion_date
