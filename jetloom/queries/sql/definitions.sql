-- Terms that several statements use.
WITH
names AS (
    SELECT
        ['j1_px', 'j1_py', 'j1_pz', 'j1_e', 'j1_erel', 'j1_pt', 'j1_ptrel', 'j1_eta', 'j1_etarel',
         'j1_etarot', 'j1_phi', 'j1_phirel', 'j1_phirot', 'j1_deltar', 'j1_costheta',
         'j1_costhetarel'] AS feature_list,
        ['j_pt', 'j_eta', 'j_mass'] || [printf('j_feat%02d', i) FOR i IN range(3, 53)]
            AS observable_list,
        ['gluon', 'light quark', 'W boson', 'Z boson', 'top quark'] AS class_list
),
known_features AS (
    SELECT *, feature IN ('j1_e', 'j1_erel', 'j1_pt', 'j1_ptrel', 'j1_deltar') AS positive
    FROM (SELECT unnest(feature_list) AS feature, unnest(range(16)) AS f FROM names)
),
known_observables AS (
    SELECT unnest(observable_list) AS observable, unnest(range(53)) AS o FROM names
),
classes AS (SELECT unnest(class_list) AS class_name, unnest(range(5))::TINYINT AS label FROM names),

-- Source files and their jets.
file_columns AS (
    SELECT
        archive_dir, file_name,
        list_filter([try(decode(n)) FOR n IN constituent_names],
                    lambda n: n IS DISTINCT FROM 'j1_pdgid') AS constituent_columns,
        [try(decode(n)) FOR n IN jet_names][1:greatest(len(jet_names) - 6, 0)] AS jet_columns
    FROM raw_files
    WHERE archive_dir IN ('train', 'val') AND file_name GLOB 'jetImage_*_150p_*.h5'
),
listed_files AS (
    SELECT *,
        constituent_columns IS NOT DISTINCT FROM (SELECT feature_list FROM names)
        AND jet_columns IS NOT DISTINCT FROM (SELECT observable_list FROM names) AS standard
    FROM file_columns
),
source_jets AS (
    SELECT DISTINCT ON (archive_dir, file_name, source_row)
        archive_dir, file_name, source_row, constituents, jets, landed_at,
        file_name[:-4] AS source_file,
        [s FOR s IN constituents IF len([v FOR v IN s IF v <> 0]) > 0] AS real_slots,
        coalesce(len(constituents) = 150
            AND len([s FOR s IN constituents IF len(s) = 16 AND list_count(s) = 16]) = 150, false)
            AS block_shaped,
        coalesce(len(jets) = 59 AND jets[54] + jets[55] + jets[56] + jets[57] + jets[58] = 1, false)
            AS flags_add_up
    FROM raw_jets
    WHERE archive_dir IN ('train', 'val') AND file_name GLOB 'jetImage_*_150p_*.h5'
),
judged_jets AS (
    SELECT *,
        row_number() OVER (PARTITION BY archive_dir ORDER BY file_name, source_row) - 1 AS row_id,
        coalesce(block_shaped AND len(jets) = 59 AND list_count(jets) = 59, false) AS shaped,
        len([s FOR s IN real_slots IF isnan(s[6]) OR s[6] <= 0]) > 0 AS bad_pt,
        coalesce(shaped AND NOT bad_pt AND flags_add_up, false) AS valid,
        if(flags_add_up, list_position(jets[54:58], list_max(jets[54:58])) - 1, NULL)::TINYINT
            AS label,
        flags_add_up AND len([v FOR v IN jets[54:58] IF v = 0]) = 4 AS one_hot
    FROM source_jets
),
exportable AS (
    SELECT judged_jets.*,
        [[coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN s]
         FOR s IN real_slots] AS float_slots,
        [coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN jets] AS float_jets
    FROM judged_jets JOIN listed_files USING (archive_dir, file_name)
    WHERE valid AND standard
),
volumes AS (
    SELECT archive_file, count(*) AS blocks,
        unhex(string_agg(coalesce(hex(payload), ''), '' ORDER BY block_no)) AS content
    FROM (SELECT DISTINCT * FROM download_blocks)
    GROUP BY archive_file
),

-- The published record.
record_rows AS (
    SELECT *,
        CASE
            WHEN shard_file GLOB 'train-*.parquet' THEN 'train'
            WHEN shard_file GLOB 'validation-*.parquet' THEN 'validation'
            WHEN shard_file GLOB 'test-*.parquet' THEN 'test'
        END AS split,
        list_value(*COLUMNS('^j1_')) AS lists,
        list_value(*COLUMNS('^j_')) AS observable_values,
        [(c = label)::FLOAT FOR c IN range(5)] AS y
    FROM record_jets
),
judged_rows AS (
    SELECT *,
        len([l FOR l IN lists IF list_count(l) = len(l)]) < 16 AS null_value,
        list_unique([len(l) FOR l IN lists]) > 1 AS uneven,
        len([l FOR l IN lists IF len(l) > 150]) > 0 AS too_wide,
        len([v FOR v IN flatten(lists) IF NOT isfinite(v)]) > 0 AS not_finite,
        coalesce(len([v FOR v IN j1_pt IF v <= 0]) > 0, false) AS bad_pt,
        coalesce(label NOT BETWEEN 0 AND 4, true) AS bad_label,
        null_value OR uneven OR too_wide OR not_finite OR bad_pt OR bad_label AS unsound
    FROM record_rows
),
split_rows AS (SELECT * FROM judged_rows WHERE split IS NOT NULL),
sound AS (
    SELECT *, len(j1_pt)::INT AS multiplicity,
        row_number() OVER (PARTITION BY split ORDER BY shard_file, shard_row) - 1 AS pos,
        [e.i FOR e IN list_sort([{k: -j1_pt[i], i: i} FOR i IN range(1, len(j1_pt) + 1)])]
            AS pt_order
    FROM split_rows
    WHERE NOT unsound
),
-- Every value of every sound jet, by falling pT and padded to 150 slots.
padded_values AS NOT MATERIALIZED (
    SELECT split, pos, slot, f, feature, positive, slot < multiplicity AS filled,
        coalesce(lists[f + 1][pt_order[slot + 1]], 0)::DOUBLE AS value
    FROM sound, range(150) slots(slot), known_features
),
fitted AS (
    SELECT k, f, feature, positive, min(value) AS low, max(value) AS high,
        if(positive, high, (high - low) / 2) AS scale
    FROM padded_values, (VALUES (8), (16), (32), (150)) counts(k)
    WHERE split = 'train' AND slot < k
    GROUP BY k, f, feature, positive
),
normalised AS (
    SELECT k, split, pos, label, y,
        [[coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN
          [coalesce(lists[f][pt_order[s]], 0)::DOUBLE / (scales[f] + 1e-8) FOR f IN range(1, 17)]]
         FOR s IN range(1, k + 1)] AS x
    FROM sound, (SELECT k, list(scale ORDER BY f) AS scales FROM fitted GROUP BY k)
),
usable_scale_sets AS (
    SELECT scale_set, list(scales[entry]::DOUBLE ORDER BY f) AS scales
    FROM (
        SELECT *,
            len(feature_names) + 1 - list_position(list_reverse(feature_names), feature) AS entry
        FROM saved_scales, known_features
        WHERE len(feature_names) = len(kinds) AND len(kinds) = len(scales)
    )
    WHERE kinds[entry] IN ('centered', 'positive')
        AND isfinite(scales[entry]) AND scales[entry] >= 0
    GROUP BY scale_set
    HAVING count(*) = 16
),
normalised_by_set AS (
    SELECT scale_set, split, shard_file, shard_row, y,
        [[coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN
          [coalesce(lists[f][pt_order[s]], 0)::DOUBLE / (scales[f] + 1e-8) FOR f IN range(1, 17)]]
         FOR s IN range(1, 33)] AS x
    FROM sound, usable_scale_sets
),
train_observables AS (
    SELECT pos, label, o, observable_values[o + 1]::DOUBLE AS value
    FROM sound, known_observables
    WHERE split = 'train' AND isfinite(value)
)
