SELECT split_part(shard_file, '-', 1) AS prefix,
    (list_position(['train', 'validation', 'test'], split) - 1)::INT AS split_rank,
    'data/' || split || '-*.parquet' AS file_pattern,
    count(DISTINCT shard_file) AS shards, count(*) AS jets
FROM record_rows
WHERE shard_file GLOB '*.parquet'
GROUP BY ALL
