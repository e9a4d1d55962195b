WITH checked AS (
    SELECT *,
        if(nconstituents > 0, nconstituents, max_constituents) AS slots,
        (len(features) - len([n FOR n IN features IF n IN feature_list]))::INT AS unknown_features,
        list_contains(features, 'j1_pt') AS has_pt,
        (SELECT count(*) FROM sound WHERE multiplicity > max_constituents) AS too_wide_jets,
        (SELECT count(*) FROM sound WHERE label >= n_classes) AS bad_label_jets
    FROM loader_configs, names
)
SELECT config_name, slots, unknown_features, has_pt, too_wide_jets, bad_label_jets,
    has_pt AND unknown_features = 0 AND too_wide_jets = 0 AND bad_label_jets = 0 AS passes,
    4 * (SELECT count(*) FROM sound) * (slots * len(features) + n_classes) AS cache_bytes
FROM checked
