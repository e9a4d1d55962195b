WITH listed AS (
    SELECT *, (
        SELECT count(*) FROM raw_files f
        WHERE f.archive_file = c.archive_file AND f.archive_dir = c.archive_dir
            AND file_name GLOB 'jetImage_*_150p_*.h5'
    ) AS unpacked_files
    FROM archive_checksums c
)
SELECT archive_file, archive_dir, unpacked_files,
    CASE
        WHEN unpacked_files > 0 THEN 'skip'
        WHEN md5(content) = published_md5 THEN 'unpack'
        ELSE 'download'
    END AS next_step
FROM listed LEFT JOIN volumes USING (archive_file)
