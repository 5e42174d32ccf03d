-- One row per file record of each landing notice: bucket, folder, name and size.
WITH records AS (SELECT notice_id, unnest(records) AS r FROM landing_notices)
SELECT notice_id,
       r.s3.bucket.name AS bucket,
       CASE WHEN strpos(r.s3.object.key, '/') > 0
            THEN regexp_extract(r.s3.object.key, '^(.*)/[^/]*$', 1) ELSE '' END AS directory,
       regexp_extract(r.s3.object.key, '([^/]*)$', 1) AS file_name,
       CAST(r.s3.object.size AS BIGINT) AS size_bytes
FROM records
