WITH placed AS (
    SELECT *, count(*) OVER w AS n,
        sum(285 + 64 * multiplicity + strlen(source_file)) OVER w AS size,
        greatest(1, n * 1048576 // size)::BIGINT AS per_shard
    FROM sound
    WINDOW w AS (PARTITION BY split)
)
SELECT
    printf('%s-%05d-of-%05d.parquet', split, pos // per_shard, (n - 1) // per_shard + 1)
        AS shard_file,
    pos % per_shard AS shard_row, source_file, source_row, label, j1_pt
FROM placed
