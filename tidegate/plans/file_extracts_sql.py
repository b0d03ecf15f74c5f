"""DuckDB reference queries for the expected output of the ``file_extracts`` jobs that SQL can express."""

REDELIVERY_STATUSES = """
SELECT file_id, source_name, sha256(file_bytes) AS content_sha256,
       first(file_id) OVER (PARTITION BY source_name, file_bytes ORDER BY modified_at, file_id) AS first_file_id,
       CASE WHEN first_file_id <> file_id THEN 'copy'
            WHEN row_number() OVER (PARTITION BY source_name, file_path ORDER BY modified_at, file_id) > 1
            THEN 'rewritten' ELSE 'first' END AS verdict
FROM landed_files WHERE file_bytes IS NOT NULL"""
