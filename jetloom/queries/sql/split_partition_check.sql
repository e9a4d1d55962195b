WITH counted AS (
    SELECT split, source_file, source_row,
        count(*) OVER w AS copies, count(DISTINCT split) OVER w AS splits
    FROM split_rows
    WINDOW w AS (PARTITION BY source_file, source_row)
)
SELECT source_file,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'validation') AS validation_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    count(DISTINCT source_row) AS jets,
    count(DISTINCT source_row) FILTER (copies > 1) AS repeated_jets,
    count(DISTINCT source_row) FILTER (splits > 1) AS shared_jets,
    max(source_row) - min(source_row) + 1 - jets AS skipped_jets,
    repeated_jets = 0 AND skipped_jets = 0 AND test_rows IN (0, count(*)) AS clean
FROM counted
GROUP BY source_file
