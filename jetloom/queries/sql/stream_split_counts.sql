SELECT split, if(bad_label, -1, label)::INT AS class_id, count(*) AS jets,
    coalesce(sum(len(j1_pt)), 0)::BIGINT AS n_constituents,
    coalesce(max(len(j1_pt)), 0)::INT AS widest
FROM split_rows
GROUP BY ALL
