SELECT archive_dir, file_name, source_row,
    [[coalesce(try_cast(v AS FLOAT), (v * 'inf'::DOUBLE)::FLOAT) FOR v IN
      [coalesce(float_slots[pt_order[s]][f], 0)::DOUBLE / (scales[f] + 1e-8) FOR f IN range(1, 17)]]
     FOR s IN range(1, 33)] AS x
FROM (
    SELECT *,
        [e.i FOR e IN list_sort([{k: -float_slots[i][6], i: i}
                                 FOR i IN range(1, len(float_slots) + 1)])] AS pt_order
    FROM exportable
    WHERE len([s FOR s IN float_slots
               IF s[6] <= 0 OR len([v FOR v IN s IF NOT isfinite(v)]) > 0]) = 0
), (SELECT list(scale::FLOAT::DOUBLE ORDER BY f) AS scales FROM fitted WHERE k = 32)
