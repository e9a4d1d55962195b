SELECT split, count(*) AS jets,
    count(*) FILTER (null_value) AS null_value,
    count(*) FILTER (uneven) AS uneven,
    count(*) FILTER (too_wide) AS too_wide,
    count(*) FILTER (not_finite) AS not_finite,
    count(*) FILTER (bad_pt) AS bad_pt,
    count(*) FILTER (bad_label) AS bad_label,
    count(*) FILTER (unsound) AS unsound,
    count(*) FILTER (len([v FOR v IN observable_values IF isfinite(v)]) < 53) AS bad_observable,
    coalesce(max(list_max([len(l) FOR l IN lists])), 0)::INT AS widest
FROM split_rows
GROUP BY split
