WITH slots AS (
    SELECT archive_dir, file_name, source_row,
        unnest(constituents) AS s, unnest(range(150)) AS place
    FROM source_jets
    WHERE block_shaped
)
SELECT archive_dir, file_name, source_row,
    (row_number() OVER (PARTITION BY archive_dir, file_name, source_row ORDER BY place) - 1)::INT
        AS slot,
    place::INT AS raw_slot,
    [coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN s] AS features
FROM slots
WHERE len([v FOR v IN s IF v <> 0]) > 0
