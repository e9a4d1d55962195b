SELECT shard_file, shard_row, least(multiplicity, 32) AS kept, multiplicity - kept AS dropped,
    [[coalesce(l[pt_order[s]], 0) FOR l IN lists] FOR s IN range(1, 33)] AS x
FROM sound
