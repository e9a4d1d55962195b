SELECT scale_set, shard_file, shard_row, x FROM normalised_by_set WHERE split = 'test'
