SELECT archive_dir, date_trunc('hour', make_timestamp(epoch_us(landed_at))) AS hour_start,
    count(*) AS jets, count(*) FILTER (NOT valid) AS invalid_jets,
    sum(if(valid, len(real_slots), 0))::BIGINT AS n_constituents
FROM judged_jets
WHERE landed_at IS NOT NULL
GROUP BY archive_dir, hour_start
