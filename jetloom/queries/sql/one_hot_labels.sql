SELECT shard_file, shard_row, split, label, if(bad_label, NULL, y) AS y FROM split_rows
