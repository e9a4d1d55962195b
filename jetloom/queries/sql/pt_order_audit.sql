WITH checked AS (
    SELECT *, len([i FOR i IN range(1, multiplicity) IF j1_pt[i + 1] > j1_pt[i]]) AS steps_up
    FROM sound
)
SELECT shard_file, count(*) AS jets, sum(steps_up)::BIGINT AS rises,
    count(*) FILTER (steps_up > 0) AS unsorted_jets,
    count(*) FILTER (list_unique(j1_pt) < multiplicity) AS tied_jets,
    count(*) FILTER (list_max(pt_order[1:32]) > 32) AS miscut_jets
FROM checked
GROUP BY shard_file
