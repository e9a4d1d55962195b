WITH counts AS (
    SELECT split, 'data/' || split || '-*.parquet' AS file_pattern, count(*) AS jets,
        count(*) FILTER (label = 0) AS gluon, count(*) FILTER (label = 1) AS light_quark,
        count(*) FILTER (label = 2) AS w_boson, count(*) FILTER (label = 3) AS z_boson,
        count(*) FILTER (label = 4) AS top_quark
    FROM split_rows
    GROUP BY split
)
SELECT *, (SELECT count(*) FROM split_rows) AS record_total,
    format('| `{}` | {:,} | {:,} | {:,} | {:,} | {:,} | {:,} |',
           split, jets, gluon, light_quark, w_boson, z_boson, top_quark) AS card_line
FROM counts
