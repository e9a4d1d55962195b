SELECT split, row_number() OVER (PARTITION BY split ORDER BY shard_file, shard_row) - 1 AS pos,
    j1_pt, j1_etarel, j1_phirel, label
FROM split_rows
WHERE split <> 'train'
