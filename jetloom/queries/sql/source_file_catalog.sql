WITH files AS (
    SELECT archive_dir, file_name, count(source_row) AS jets
    FROM listed_files LEFT JOIN source_jets USING (archive_dir, file_name)
    GROUP BY ALL
)
SELECT archive_dir, file_name, file_name[:-4] AS source_file, row_number() OVER w - 1 AS file_rank,
    jets, (sum(jets) OVER w - jets)::BIGINT AS first_row_id
FROM files
WINDOW w AS (PARTITION BY archive_dir ORDER BY file_name)
