SELECT file_id, if(file_bytes IS NULL, 'missing', 'restored') AS status,
       CASE WHEN file_bytes IS NOT NULL THEN file_id || '/submission.csv' END AS output_path,
       octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS md5
FROM (SELECT DISTINCT reference_id AS file_id FROM submission_files WHERE reference_id IS NOT NULL)
LEFT JOIN submission_files USING (file_id)
