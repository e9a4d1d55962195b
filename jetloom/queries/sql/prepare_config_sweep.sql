WITH places AS (
    SELECT *, if(nconstituents > 0, nconstituents, max_constituents) AS slots,
        config_name || if(nconstituents > 0, '/nconst_' || nconstituents, '/full') AS cache_folder,
        unnest(features) AS feature, unnest(range(len(features)))::INT AS feature_idx
    FROM loader_configs, names
    WHERE max_constituents > 0 AND list_contains(features, 'j1_pt')
        AND len([n FOR n IN features IF n IN feature_list]) = len(features)
),
taken AS (
    SELECT config_name, split, feature_idx, feature, cache_folder, slots, positive,
        [coalesce(lists[f + 1][pt_order[s]], 0)::DOUBLE FOR s IN range(1, slots + 1)] AS padded
    FROM places JOIN known_features USING (feature)
    JOIN sound ON multiplicity <= max_constituents AND label < n_classes
),
scaled AS (
    SELECT config_name, feature_idx,
        if(positive, max(list_max(padded)), (max(list_max(padded)) - min(list_min(padded))) / 2)
            AS scale
    FROM taken WHERE split = 'train'
    GROUP BY config_name, feature_idx, positive
)
SELECT config_name, split, feature_idx, feature, cache_folder, slots, count(*) AS jets, scale,
    sum(list_sum([coalesce(try_cast(abs(v / (scale + 1e-8)) AS FLOAT), 'inf')::DOUBLE
                  FOR v IN padded])) AS x_abs_sum
FROM taken JOIN scaled USING (config_name, feature_idx)
GROUP BY ALL
