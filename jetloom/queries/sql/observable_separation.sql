WITH sided AS (
    SELECT o, classes.label, value, train_observables.label = classes.label AS is_signal
    FROM train_observables, classes
),
compared AS (
    SELECT *,
        count(*) FILTER (NOT is_signal) OVER (PARTITION BY o, label ORDER BY value)
        - count(*) FILTER (NOT is_signal) OVER (PARTITION BY o, label, value) / 2 AS wins
    FROM sided
)
SELECT observable, label, count(*) FILTER (is_signal) AS signal_jets,
    count(*) FILTER (NOT is_signal) AS background_jets,
    sum(wins) FILTER (is_signal) / nullif(signal_jets * background_jets, 0) AS auc
FROM (SELECT * FROM known_observables, classes) LEFT JOIN compared USING (o, label)
GROUP BY observable, label
