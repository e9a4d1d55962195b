SELECT shard_file, shard_row,
    len([i FOR i IN range(1, multiplicity + 1) IF pt_order[i] <> i])::INT AS moved,
    list_select(COLUMNS('^j1_'), pt_order)
FROM sound
