WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (shard_file, shard_row))) FROM record_jets)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows
),
described AS (
    SELECT *, (row_number() OVER () - 1)::INT AS ordinal
    FROM (DESCRIBE SELECT * EXCLUDE (shard_file, shard_row) FROM record_jets)
)
SELECT column_name, ordinal,
    CASE
        WHEN column_name IN ('label', 'source_file', 'source_row') THEN 'extra'
        WHEN column_type LIKE '%[]' THEN 'constituent'
        ELSE 'jet'
    END AS column_role,
    CASE column_type
        WHEN 'FLOAT[]' THEN 'array<float>'
        WHEN 'VARCHAR' THEN 'string'
        ELSE lower(column_type)
    END AS data_type,
    null_rows
FROM described JOIN nulls USING (column_name)
