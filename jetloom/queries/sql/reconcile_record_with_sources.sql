SELECT source_file,
    count(DISTINCT source_row) FILTER (split IS NULL) AS unpublished,
    count(DISTINCT source_row) FILTER (archive_dir IS NULL) AS unsourced,
    count(DISTINCT source_row) FILTER (split IS NOT NULL AND archive_dir IS NOT NULL) AS matched,
    count(DISTINCT source_row) FILTER ((archive_dir = 'val') <> (split = 'test')) AS misplaced,
    count(DISTINCT source_row) FILTER (shaped AND len(j1_pt) <> len(real_slots)) AS resized
FROM judged_jets FULL JOIN split_rows USING (source_file, source_row)
GROUP BY source_file
