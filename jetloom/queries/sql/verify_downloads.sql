SELECT archive_file, coalesce(blocks, 0) AS blocks,
    coalesce(octet_length(content), 0) AS size_bytes, md5(content) AS actual_md5,
    CASE
        WHEN content IS NULL THEN 'missing'
        WHEN published_md5 IS NULL THEN 'unlisted'
        WHEN md5(content) = published_md5 THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM volumes FULL JOIN archive_checksums USING (archive_file)
