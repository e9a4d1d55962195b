WITH files AS (
    SELECT archive_dir, file_name, count(*) AS jets,
        make_timestamp(max(epoch_us(landed_at))) AS latest,
        if(regexp_full_match(file_name, 'jetImage_[0-9]{1,18}_150p_[0-9]{1,18}_[0-9]{1,18}\.h5'),
           split_part(file_name[:-4], '_', 5)::BIGINT - split_part(file_name, '_', 4)::BIGINT, NULL)
            AS expected_jets
    FROM source_jets
    GROUP BY archive_dir, file_name
)
SELECT archive_dir, file_name, jets, expected_jets,
    coalesce(['short', 'complete', 'overfull'][sign(jets - expected_jets) + 2], 'unknown')
        AS status,
    latest AS last_landed_at
FROM files
