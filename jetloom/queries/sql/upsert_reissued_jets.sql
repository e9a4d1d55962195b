WITH published AS (
    SELECT DISTINCT ON (source_file, source_row) * FROM sound ORDER BY shard_file, shard_row
),
offered AS (SELECT DISTINCT ON (source_file, source_row) * FROM exportable ORDER BY archive_dir)
SELECT source_file, source_row,
    coalesce(split, if(archive_dir = 'val', 'test', 'train')) AS split,
    CASE
        WHEN archive_dir IS NULL THEN 'kept'
        WHEN shard_file IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS outcome,
    coalesce(offered.label, published.label) AS label,
    coalesce(float_jets[1], j_pt) AS j_pt,
    coalesce([s[6] FOR s IN float_slots], j1_pt) AS j1_pt
FROM published FULL JOIN offered USING (source_file, source_row)
