WITH named AS (
    SELECT archive_dir, file_name,
        list_filter([try(decode(n)) FOR n IN constituent_names],
                    lambda n: n IS DISTINCT FROM 'j1_pdgid') AS constituent_columns,
        [try(decode(n)) FOR n IN jet_names][1:greatest(len(jet_names) - 6, 0)] AS jet_columns,
        constituent_columns || jet_columns || ['label', 'source_file', 'source_row'] AS all_names,
        list_position(constituent_columns, 'j1_pt') AS pt,
        len(constituent_columns) AS m, len(jet_columns) AS q
    FROM raw_files
    WHERE archive_dir IN ('train', 'val') AND file_name GLOB 'jetImage_*.h5'
),
accepted AS (
    SELECT DISTINCT ON (archive_dir, file_name, source_row) *,
        [s FOR s IN constituents IF len([v FOR v IN s IF v <> 0]) > 0] AS slots,
        jets[q + 1:q + 5] AS flags
    FROM raw_jets JOIN named USING (archive_dir, file_name)
    WHERE pt > 0 AND list_unique([lower(n) FOR n IN all_names]) = m + q + 3
        AND len([s FOR s IN constituents IF len(s) = m AND list_count(s) = m]) = len(constituents)
        AND len(jets) = q + 6 AND list_count(jets) = q + 6
        AND flags[1] + flags[2] + flags[3] + flags[4] + flags[5] = 1
        AND len([s FOR s IN slots IF isnan(s[pt]) OR s[pt] <= 0]) = 0
)
SELECT archive_dir, file_name, source_row, constituent_columns, jet_columns,
    (max(len(constituents)) OVER (PARTITION BY constituent_columns, jet_columns))::INT AS width,
    (list_position(flags, list_max(flags)) - 1)::TINYINT AS label,
    [[coalesce(try_cast(s[f] AS FLOAT), (s[f] * 'inf'::DOUBLE)::FLOAT) FOR s IN slots]
     FOR f IN range(1, m + 1)] AS features,
    [coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN jets[1:q]] AS observables
FROM accepted
