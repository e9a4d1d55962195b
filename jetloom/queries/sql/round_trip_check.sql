WITH rebuilt AS (
    SELECT *,
        list_resize(float_slots::DOUBLE[][], 150, list_resize([]::DOUBLE[], 16, 0)) AS block
    FROM exportable
)
SELECT archive_dir, file_name, count(*) AS jets,
    count(*) FILTER (block = constituents) AS identical_jets,
    count(*) FILTER (len([v FOR v IN flatten(constituents[len(real_slots) + 1:]) IF v <> 0]) > 0)
        AS shifted_jets,
    count(*) FILTER (float_slots::DOUBLE[][] <> real_slots) AS rounded_jets
FROM rebuilt
GROUP BY archive_dir, file_name
