SELECT shard_file, shard_row, unnest(range(multiplicity))::INT AS slot, split, label,
    unnest(COLUMNS('^j1_'))
FROM sound
