WITH numbers AS (
    SELECT feature AS column_name, unnest([s[f + 1] FOR s IN constituents]) AS value
    FROM judged_jets, known_features WHERE shaped
    UNION ALL
    SELECT observable, jets[o + 1] FROM judged_jets, known_observables WHERE shaped
),
stored AS (
    SELECT *, try_cast(value AS FLOAT)::DOUBLE AS as_float
    FROM numbers WHERE isfinite(value) AND value <> 0
)
SELECT column_name, count(value) AS checked,
    count(value) FILTER (as_float IS DISTINCT FROM value) AS inexact,
    count(value) FILTER (as_float IS NULL) AS overflowed,
    count(value) FILTER (as_float = 0) AS vanished,
    coalesce(max(abs(as_float - value) / abs(value)), 0) AS max_rel_error
FROM (SELECT unnest(feature_list || observable_list) AS column_name FROM names)
LEFT JOIN stored USING (column_name)
GROUP BY ALL
