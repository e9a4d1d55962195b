WITH sized AS (
    SELECT split, pos, 285 + 64 * multiplicity + strlen(source_file) AS size FROM sound
),
placed AS (
    SELECT *,
        pos // greatest(1, count(*) OVER w * target_bytes // sum(size) OVER w) AS shard_index
    FROM sized, (VALUES (524288000::BIGINT), (262144)) targets(target_bytes)
    WINDOW w AS (PARTITION BY target_bytes, split)
)
SELECT target_bytes, split, shard_index::INT AS shard_index,
    printf('%s-%05d-of-%05d.parquet', split, shard_index::INT,
           count(*) OVER (PARTITION BY target_bytes, split)) AS shard_name,
    min(pos) AS first_pos, count(*) AS jets, sum(size)::BIGINT AS size_bytes
FROM placed
GROUP BY target_bytes, split, placed.shard_index
