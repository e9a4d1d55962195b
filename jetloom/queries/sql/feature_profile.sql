WITH entries AS (
    SELECT split, label, feature AS column_name, lists[f + 1] AS found FROM sound, known_features
    UNION ALL
    SELECT split, label, observable, [observable_values[o + 1]] FROM sound, known_observables
),
gathered AS (
    SELECT *, [v::DOUBLE FOR v IN everything IF isfinite(v)] AS finite
    FROM (SELECT * EXCLUDE (found), flatten(list(found)) AS everything FROM entries GROUP BY ALL)
)
SELECT split, label, column_name, len(finite) AS n_finite, len(everything) - len(finite) AS n_bad,
    list_min(finite) AS low, list_max(finite) AS high, list_avg(finite) AS mean,
    list_stddev_pop(finite) AS spread
FROM gathered
