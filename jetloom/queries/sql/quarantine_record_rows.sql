SELECT shard_file, shard_row, source_file, source_row,
    CASE
        WHEN split IS NULL THEN 'no_split'
        WHEN null_value THEN 'null_value'
        WHEN uneven THEN 'uneven'
        WHEN too_wide THEN 'too_wide'
        WHEN not_finite THEN 'not_finite'
        WHEN bad_pt THEN 'bad_pt'
        ELSE 'bad_label'
    END AS reason
FROM judged_rows
WHERE split IS NULL OR unsound
