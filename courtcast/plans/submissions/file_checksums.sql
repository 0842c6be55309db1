SELECT f.file_id, f.file_path, octet_length(f.file_bytes) AS size_bytes, md5(f.file_bytes) AS md5,
       nullif(count(f.file_bytes) OVER (PARTITION BY md5(f.file_bytes)), 0) AS copies,
       md5(f.file_bytes) = md5(archived.file_bytes) AS matches_reference
FROM submission_files f LEFT JOIN submission_files archived ON archived.file_id = f.reference_id
