SELECT shard_file, shard_row, split, x, y FROM normalised_by_set WHERE scale_set = 'frozen'
