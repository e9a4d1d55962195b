SELECT shard_file, shard_row, multiplicity,
    [[coalesce(l[s], 0)::DOUBLE FOR l IN lists] FOR s IN range(1, 151)] AS x
FROM sound
