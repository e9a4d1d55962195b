SELECT split, pos, shard_file, shard_row, multiplicity,
    (sum(multiplicity) OVER (PARTITION BY split ORDER BY pos) - multiplicity)::BIGINT
        AS first_offset
FROM sound
