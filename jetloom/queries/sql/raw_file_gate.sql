SELECT archive_dir, file_name, count(source_row) AS jets, count(*) FILTER (NOT valid) AS bad_jets,
    min(source_row) FILTER (NOT valid) AS first_bad_row,
    CASE
        WHEN count(standard) = 0 THEN 'unlisted'
        WHEN bool_or(NOT standard) THEN 'names'
        WHEN bool_or(NOT shaped) THEN 'shape'
        WHEN bool_or(bad_pt) THEN 'pt'
        WHEN bool_or(NOT flags_add_up) THEN 'flags'
        ELSE 'ok'
    END AS verdict
FROM judged_jets FULL JOIN listed_files USING (archive_dir, file_name)
GROUP BY archive_dir, file_name
