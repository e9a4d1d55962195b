WITH published AS (
    SELECT DISTINCT ON (source_file, source_row) * FROM sound ORDER BY shard_file, shard_row
),
offered AS (SELECT DISTINCT ON (source_file, source_row) * FROM exportable ORDER BY archive_dir),
merged AS (
    SELECT source_file, source_row, shard_file, shard_row, file_name,
        coalesce(split, if(archive_dir = 'val', 'test', 'train')) AS split,
        coalesce(offered.label, published.label) AS label,
        coalesce(float_slots, [[l[i] FOR l IN lists] FOR i IN range(1, multiplicity + 1)]) AS slots
    FROM published FULL JOIN offered USING (source_file, source_row)
),
cached AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY split ORDER BY shard_file NULLS LAST, shard_row, file_name, source_row
        ) - 1 AS pos,
        list_resize(
            [slots[e.i] FOR e IN list_sort([{k: -slots[i][6], i: i}
                                            FOR i IN range(1, len(slots) + 1)])],
            32, list_resize([]::FLOAT[], 16, 0)
        )::DOUBLE[][] AS block
    FROM merged
    WHERE len([s FOR s IN slots IF s[6] <= 0 OR len([v FOR v IN s IF NOT isfinite(v)]) > 0]) = 0
),
refitted AS (
    SELECT f, if(positive, max(slot[f + 1]), (max(slot[f + 1]) - min(slot[f + 1])) / 2) AS scale
    FROM (SELECT unnest(block) AS slot FROM cached WHERE split = 'train'), known_features
    GROUP BY f, positive
)
SELECT split, pos, source_file, source_row,
    [[coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN
      [s[f] / (scales[f] + 1e-8) FOR f IN range(1, 17)]] FOR s IN block] AS x,
    [(c = label)::FLOAT FOR c IN range(5)] AS y
FROM cached, (SELECT list(scale ORDER BY f) AS scales FROM refitted)
