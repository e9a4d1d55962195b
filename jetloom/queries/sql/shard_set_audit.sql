WITH sets AS (
    SELECT split, split_part(shard_file, '-', 4)[:-9]::INT AS declared,
        count(DISTINCT shard_file) AS shards, count(*) AS jets,
        list(DISTINCT split_part(shard_file, '-', 2)::INT) AS present
    FROM split_rows
    WHERE regexp_full_match(shard_file, '[a-z]+-[0-9]{5,9}-of-[0-9]{5,9}\.parquet')
    GROUP BY ALL
)
SELECT split, declared, shards, jets,
    declared - len([i FOR i IN present IF i < declared]) AS missing_shards,
    list_min([i FOR i IN range(least(declared, shards + 1)) IF i NOT IN present])::INT
        AS first_missing,
    count(*) OVER (PARTITION BY split) - 1 AS other_sets
FROM sets
